"""Exact Jaccard similarity self-join on word n-grams via vertical partitioning (Rong et al., 2017).

Shingles are sorted in a global order, rarest first, which is split into fragments. A document's
shingles within one fragment form a *segment*. The overlap of two documents is computed per fragment
and summed per pair.

Candidate pairs that cannot reach the threshold are pruned, with no false negatives:

- A document with too many shingles unique to it cannot match any other.
- Documents with identical shingle sets are represented by the one with the smallest id.
- Two similar documents must share a shingle early in the order, with enough shingles remaining
  after it in both (the prefix and position filters of Xiao et al., 2008). Boilerplate sorts last,
  so it generates no candidates unless it makes up most of a document.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.llm.batches import select_id_and_text, stored, aggregate_for_skew_join
from stationqc.llm.components import find_connected_components
from stationqc.llm.shingles import shingle_lists, shingle_profiles
from stationqc.session import get_shuffle_partitions
from stationqc.sources.scratch import release_materialized

_TEXT_BYTES_PER_FRAGMENT = 32 * 2**20
_HASH_RANGE_BITS = 2
_PAIRS_PER_SALT = 256


def jaccard_components(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of the Jaccard similarity graph.

    Returns one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest id in its
    component. A null, empty or blank text has no shingles and forms a singleton component. The
    threshold is inclusive. Duplicate rows each get a result row.
    Rows with a null id are dropped, extra columns are ignored, and empty input gives empty output.

    Each document is first compared with the hubs (most central documents) of its rarest shingles.
    A second pass compares only the candidates that are not yet connected, so the cost of a cluster
    of near-duplicates is roughly linear in its size rather than quadratic.
    """
    join = _VerticalJoin(select_id_and_text(docs, id_col, text_col), n, threshold)
    hub_links = join.links(join.hub_pairs())
    roots = hub_roots = find_connected_components(
        hub_links.select("left_id", "right_id")
    )
    cross_links = join.links(join.pairs_across(hub_roots))
    if not cross_links.isEmpty():
        roots = find_connected_components(
            cross_links.select("left_id", "right_id").union(hub_roots)
        )
    members_with_roots = join.members.join(
        roots.toDF("set_id", "root"), "set_id", "left"
    )
    component_id = F.coalesce("root", "set_id").alias("component_id")
    result = stored(
        members_with_roots.select(
            "doc_id", F.col("size").alias("n_shingles"), component_id
        )
    )
    release_materialized(
        join.members, join.segments, hub_links, hub_roots, cross_links, roots
    )
    return result


def jaccard_pairs(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set membership.

    Pairs have `left_id` < `right_id`, `overlap` and `jaccard`. Membership has `doc_id`,
    `n_shingles` and `set_id`, the id that represents the document in pairs. Edge cases are handled
    as in `jaccard_components`, which is preferable when near-duplicate clusters are large.
    """
    join = _VerticalJoin(select_id_and_text(docs, id_col, text_col), n, threshold)
    pairs = join.links(join.pairs_across(None))
    release_materialized(join.segments)
    return pairs, join.members.select(
        "doc_id", F.col("size").alias("n_shingles"), "set_id"
    )


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `n_links`, the number of similar documents, to the membership from `jaccard_pairs`.

    Documents with the same shingle set are counted by group size rather than expanded into pairs.
    Duplicate rows count as one document, and a text with no words has no links.
    """
    doc_counts = aggregate_for_skew_join(
        members, "set_id", F.count_distinct("doc_id").alias("documents")
    )
    edges = pairs.select("left_id", "right_id").toDF("set_id", "other_id")
    symmetric_edges = edges.union(edges.select("other_id", "set_id"))
    similar_counts = symmetric_edges.join(
        doc_counts.toDF("other_id", "documents"), "other_id"
    ).drop("other_id")
    duplicate_counts = doc_counts.withColumn("documents", F.col("documents") - 1)
    totals = aggregate_for_skew_join(
        similar_counts.unionByName(duplicate_counts),
        "set_id",
        F.sum("documents").alias("n_links"),
    )
    return members.join(totals, "set_id").select(*members.columns, "n_links")


class _VerticalJoin:
    """Candidate generation and verification over the materialized segments of a corpus."""

    def __init__(self, texts: DataFrame, n: int, threshold: float):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )
        self._numerator, self._denominator = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.members = self._members(texts, n)
        self.segments = self._segments(texts, n)

    def hub_pairs(self) -> DataFrame:
        """Pair each prefix shingle's documents with its hub, the one where it ranks earliest."""
        postings = self._postings()
        centrality = F.struct(F.col("remaining") / F.col("size"), "doc_id")
        hub = F.max_by(F.struct("doc_id", "size", "reach"), centrality).alias("other")
        return _distinct_pairs(
            postings.join(aggregate_for_skew_join(postings, "shingle", hub), "shingle")
        )

    def pairs_across(self, roots: DataFrame | None) -> DataFrame:
        """Return pairs that share a prefix shingle, pass the filters and have different roots."""
        postings = self._postings().withColumn("group", F.col("doc_id"))
        if roots is not None:
            segments_with_roots = self.segments.join(
                roots.toDF("doc_id", "root"), "doc_id", "left"
            )
            postings = self._postings(segments_with_roots).withColumn(
                "group", F.coalesce("root", "doc_id")
            )
        # Index the smaller set of each pair: its shingle must allow a match of at least equal size.
        inverted_index = postings.filter(F.col("reach") >= F.col("size")).select(
            "shingle",
            F.col("group").alias("other_group"),
            F.struct("doc_id", "size", "reach").alias("other"),
        )
        # Probe per-group bounds first, and join to a group's members only if one could match.
        bounds = F.struct(
            F.min("other.size").alias("size"), F.max("other.reach").alias("reach")
        )
        group_bounds = inverted_index.groupBy("shingle", "other_group").agg(
            bounds.alias("other")
        )
        probes = postings.join(group_bounds, "shingle").filter(
            (F.col("group") != F.col("other_group"))
            & _other_is_no_larger()
            & _passes_length_filter()
        )
        candidates = probes.drop("other").join(
            inverted_index, ["shingle", "other_group"]
        )
        return _distinct_pairs(candidates.filter(_other_is_no_larger()))

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and materialize the pairs that meet the threshold.

        In each pair, the segments of the less skewed document are shuffled to those of the more
        skewed one, the hub. A hub is replicated once per `_PAIRS_PER_SALT` of its pairs, so no
        single task processes all of them.
        """
        pairs = stored(pairs)
        skewed_docs = stored(_find_skewed_documents(pairs))
        segments = self.segments.select("doc_id", "size", "fragment", "shingles")
        exploded_salt = F.explode(
            F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
        )
        replicated = segments.join(skewed_docs, "doc_id", "left").select(
            *segments.columns, exploded_salt
        )
        hub_segments = replicated.toDF(
            "hub_id", "hub_size", "fragment", "hub_shingles", "salt"
        )
        partial_overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
        pair_overlaps = (
            _salt_pairs_by_hub(pairs, skewed_docs)
            .join(segments, "doc_id")
            .join(hub_segments, ["hub_id", "fragment", "salt"])
            .groupBy("doc_id", "hub_id", "size", "hub_size")
            .agg(F.sum(partial_overlap).alias("overlap"))
        )
        overlap = F.col("overlap")
        union_size = F.col("size") + F.col("hub_size") - overlap
        similar_pairs = pair_overlaps.filter(
            self._suffices(overlap, union_size)
        ).select(
            F.least("doc_id", "hub_id"),
            F.greatest("doc_id", "hub_id"),
            overlap,
            overlap / union_size,
        )
        links = stored(similar_pairs.toDF("left_id", "right_id", "overlap", "jaccard"))
        release_materialized(pairs, skewed_docs)
        return links

    def _suffices(self, count: Column, total: Column) -> Column:
        return count * self._denominator >= total * self._numerator

    def _members(self, texts: DataFrame, n: int) -> DataFrame:
        """Return each row's `size`, `set_id` and whether it shares enough to be `linkable`."""
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_fragments = max(
            get_shuffle_partitions(texts.sparkSession),
            text_bytes // _TEXT_BYTES_PER_FRAGMENT,
        )
        profiles = stored(shingle_profiles(texts, n, num_fragments))
        is_linkable = (F.col("size") > 0) & self._suffices(
            F.col("shared"), F.col("size")
        )
        flagged = profiles.withColumn("linkable", is_linkable)
        set_ids = aggregate_for_skew_join(
            flagged.filter("linkable"), "fingerprint", F.min("doc_id").alias("set_id")
        )
        singletons = flagged.filter("not linkable").withColumn(
            "set_id", F.col("doc_id")
        )
        members = (
            flagged.filter("linkable")
            .join(set_ids, "fingerprint")
            .unionByName(singletons)
        )
        members = stored(members.select("doc_id", "size", "set_id", "linkable"))
        release_materialized(profiles)
        return members

    def _segments(self, texts: DataFrame, n: int) -> DataFrame:
        """Group the shingles shared among linkable sets by fragment, with a `remaining` count.

        The global order is by ceil(log2) of a shingle's frequency, then by its hash.
        Shingles that occur in only one set sort first and do not need to be stored.
        """
        canonical_ids = self.members.filter("linkable and doc_id = set_id").select(
            "doc_id"
        )
        canonical_texts = texts.join(
            canonical_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        shingle_sets = stored(shingle_lists(canonical_texts, n))
        size = F.size("shingles").cast("long").alias("size")
        doc_shingles = shingle_sets.select(
            "doc_id", size, F.explode("shingles").alias("shingle")
        )
        counts = doc_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        level = F.ceil(F.log2("count")).cast("int").alias("level")
        levels = stored(counts.select("shingle", level))
        hash_range = F.shiftright("shingle", 64 - _HASH_RANGE_BITS).cast("int")
        fragment = (F.shiftleft("level", _HASH_RANGE_BITS) + hash_range).alias(
            "fragment"
        )
        suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("fragment"))
        segments = stored(
            doc_shingles.join(levels, "shingle")
            .repartition("doc_id")
            .groupBy("doc_id", "size", fragment)
            .agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
            .withColumn("remaining", F.sum(F.size("shingles")).over(suffix_window))
        )
        release_materialized(shingle_sets, levels)
        return segments

    def _postings(self, segments: DataFrame | None = None) -> DataFrame:
        """Return postings for prefix shingles, which could be the first one a similar pair shares.

        `reach` is the size of the largest set that could match if this is the first shared shingle.
        """
        remaining = F.col("remaining")
        size = F.col("size")
        in_prefix = self._suffices(remaining, size)
        scaled_remaining = remaining * (self._numerator + self._denominator)
        return (
            (self.segments if segments is None else segments)
            .filter(in_prefix)
            .select("*", F.posexplode("shingles").alias("place", "shingle"))
            .withColumn("remaining", remaining - F.col("place"))
            .filter(in_prefix)
            .withColumn(
                "reach",
                F.call_function("div", scaled_remaining, F.lit(self._numerator)) - size,
            )
            .drop("shingles", "place", "fragment")
        )


def _find_skewed_documents(pairs: DataFrame) -> DataFrame:
    """Return the documents with too many pairs for one salt, and how many `salts` each needs."""
    endpoints = pairs.select(F.explode(F.array("left_id", "right_id")).alias("doc_id"))
    salt_counts = endpoints.groupBy("doc_id").agg(
        F.ceil(F.count("*") / _PAIRS_PER_SALT).alias("salts")
    )
    return salt_counts.filter(F.col("salts") > 1)


def _salt_pairs_by_hub(pairs: DataFrame, skewed_docs: DataFrame) -> DataFrame:
    """Return each pair as `doc_id`, the more skewed `hub_id` and the `salt` of its hub replica."""
    endpoints = []
    for side in ("left", "right"):
        pairs = pairs.join(
            skewed_docs.toDF(f"{side}_id", f"{side}_salts"), f"{side}_id", "left"
        )
        num_salts = F.coalesce(f"{side}_salts", F.lit(1))
        endpoints.append(
            F.struct(num_salts.alias("salts"), F.col(f"{side}_id").alias("id"))
        )
    non_hub = F.least(*endpoints)
    hub = F.greatest(*endpoints)
    salt = F.pmod(F.xxhash64(non_hub["id"]), hub["salts"])
    return pairs.select(non_hub["id"], hub["id"], salt).toDF("doc_id", "hub_id", "salt")


def _other_is_no_larger() -> Column:
    return F.col("other.size") <= F.col("size")


def _passes_length_filter() -> Column:
    return (F.col("other.size") <= F.col("reach")) & (
        F.col("size") <= F.col("other.reach")
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    ids = F.col("doc_id"), F.col("other.doc_id")
    filtered = candidates.filter((ids[0] != ids[1]) & _passes_length_filter())
    return (
        filtered.select(F.least(*ids), F.greatest(*ids))
        .toDF("left_id", "right_id")
        .distinct()
    )
