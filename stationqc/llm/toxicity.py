"""Toxicity scoring with positive-unlabelled (PU) learning.

Features are words and their four- and six-byte prefixes, which approximate stems in any language.
The model uses the features that are significantly more frequent in toxic than in unlabelled text,
and `pu_learning` fits their weights. No document is used as a labelled negative example.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.llm import arrays
from stationqc.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    ship_package,
    split_batches,
    stored,
)
from stationqc.llm.pu_learning import SparseExamples, train
from stationqc.llm.sampling import bounded_sample
from stationqc.llm.shingles import shingle_sets
from stationqc.sources.scratch import release_materialized

_STEM_BYTES = (4, 6)
_MAX_TERM_FREQUENCY = 3
# Above this word count, features are scaled by 1/sqrt(length) because chance matches accumulate.
_LENGTH_NORM_WORDS = 500
_MIN_EVIDENCE = 4.0
_MIN_LIFT = 0.22
_INITIAL_WEIGHT = 2.0
_INITIAL_BIAS = -3.0
_MAX_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes and their weights. The last element of `weights` is the bias."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        return _featurize(texts, self.features).probabilities(self.weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
    max_features: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 in `labels` and a random unlabelled sample.

    `prior` is the fraction of toxic documents in `docs`. It defaults to the positive rate among
    non-null labels, which assumes the labelled documents were sampled at random. Training uses a
    deterministic sample capped by `max_positives` and `max_unlabelled`, with exact duplicates and
    most near-duplicates removed. If there are no toxic examples, or all labels are toxic and no
    prior is given, the result is a bias-only model that gives every text the same low score.
    """
    texts_df = select_id_and_text(docs, id_col, text_col)
    labels_df = labels.select(
        labels[id_col].cast("long"), labels[label_col].cast("int") == 1
    )
    labels_df = (
        labels_df.toDF("doc_id", "toxic").dropna().join(texts_df, "doc_id", "left_semi")
    )
    if prior is None:
        prior = labels_df.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    model = ToxicityModel(np.zeros(0, np.int64), np.array([_INITIAL_BIAS]))
    if not 0 < prior < 1:
        return model

    sampled_ids_df = _draw(labels_df.filter("toxic"), max_positives, True).union(
        _draw(texts_df, max_unlabelled, False)
    )
    sample_df = stored(texts_df.join(F.broadcast(sampled_ids_df), "doc_id"))
    deduplicated_ids_df = stored(_deduplicate_by_minhash(sample_df))
    examples_df = sample_df.join(
        F.broadcast(deduplicated_ids_df), ["doc_id", "positive"], "left_semi"
    )
    selected_features = _select_features(examples_df, prior, max_features)
    if selected_features.num_rows:
        features = selected_features["feature"].to_numpy()
        initial_weights = np.append(
            selected_features["weight"].to_numpy(), _INITIAL_BIAS
        )
        model = ToxicityModel(
            features,
            train(*_collect_examples(examples_df, features), prior, initial_weights),
        )
    release_materialized(sample_df, deduplicated_ids_df)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score` >= 0.5) for each row.

    A null or empty text has no features and gets the low, bias-only score. Duplicate rows are
    scored individually.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """

    def score(batches: Batches):
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            yield batch["doc_id"], model.scores(batch["text"])

    scores_df = map_batches(
        select_id_and_text(docs, id_col, text_col), score, "doc_id long, score double"
    )
    return scores_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_out_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below 0.5, keeping all columns and avoiding a shuffle."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts.fill_null("")})], _MAX_BATCH_BYTES
        )
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return docs.filter(score(docs[text_col].cast("string")) < 0.5)


def _draw(df: DataFrame, limit: int, is_positive: bool) -> DataFrame:
    sampled_ids_df = bounded_sample(
        df.select("doc_id"), "doc_id", limit, seed=int(is_positive)
    ).distinct()
    return sampled_ids_df.withColumn("positive", F.lit(is_positive))


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one document per class and MinHash, so duplicated texts don't skew feature selection."""

    def compute_minhashes(batches: Batches):
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            hashes, offsets = shingle_sets(batch["text"], 5)
            minhashes = np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (
                np.diff(offsets) > 0
            )
            yield batch["doc_id"], batch["positive"], minhashes

    minhashes_df = map_batches(
        sample_df, compute_minhashes, "doc_id long, positive boolean, family long"
    )
    return minhashes_df.groupBy("positive", "family").agg(
        F.min("doc_id").alias("doc_id")
    )


def _select_features(sample_df: DataFrame, prior: float, limit: int) -> pa.Table:
    """Return the features most strongly associated with toxicity and their initial weights."""

    def count_features(batches: Batches):
        for batch in split_batches(batches, 4 * _MAX_BATCH_BYTES):
            hashes, offsets, _ = _hash_features(batch["text"])
            hashes, offsets = _cap_term_frequencies(hashes, offsets)
            dict_array = pa.array(hashes).dictionary_encode()
            is_positive = np.repeat(
                batch["positive"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            bin_indices = 2 * dict_array.indices.to_numpy() + is_positive
            counts = np.bincount(bin_indices, minlength=2 * len(dict_array.dictionary))
            yield dict_array.dictionary, counts[1::2].copy(), counts[::2].copy()

    partial_counts_df = map_batches(
        sample_df, count_features, "feature long, toxic long, unlabelled long"
    )
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    counts_df = stored(partial_counts_df.groupBy("feature").agg(*sum_exprs))
    totals = counts_df.agg(*sum_exprs).first()
    observed = F.col("toxic")
    expected = (F.col("unlabelled") + 1) * (
        (totals.toxic or 1) / (totals.unlabelled or 1)
    )
    # Poisson log-likelihood ratio, and the estimated fraction of occurrences in toxic text.
    llr = observed * F.log(observed / expected) - observed + expected
    precision = F.least(prior * observed / expected, F.lit(1.0))
    weight = _INITIAL_WEIGHT * precision * (1 - _MIN_EVIDENCE / llr)
    selected_features = (
        counts_df.filter(
            (precision >= prior + _MIN_LIFT * (1 - prior)) & (llr >= _MIN_EVIDENCE)
        )
        .orderBy(llr.desc(), "feature")
        .limit(limit)
        .select("feature", weight.alias("weight"))
        .toArrow()
    )
    release_materialized(counts_df)
    return selected_features


def _collect_examples(
    sample_df: DataFrame, features: np.ndarray
) -> list[SparseExamples]:
    """Featurize the sample and collect its positive and unlabelled examples to the driver."""

    def featurize_batches(batches: Batches):
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            feature_indices, offsets, scales = _featurize(batch["text"], features)
            yield batch["doc_id"], batch["positive"], arrays.list_array(
                feature_indices, offsets
            ), scales

    schema = "doc_id long, positive boolean, features array<int>, scale double"
    table = (
        map_batches(sample_df, featurize_batches, schema).toArrow().sort_by("doc_id")
    )
    subsets = table.filter(pc.field("positive")), table.filter(~pc.field("positive"))
    return [
        SparseExamples(
            pc.list_flatten(subset["features"]).to_numpy(),
            arrays.lengths_to_offsets(
                pc.list_value_length(subset["features"]).to_numpy()
            ),
            subset["scale"].to_numpy(),
        )
        for subset in subsets
    ]


def _featurize(texts: pa.Array, features: np.ndarray) -> SparseExamples:
    hashes, offsets, word_counts = _hash_features(texts)
    feature_indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(feature_indices >= 0)
    scales = np.sqrt(_LENGTH_NORM_WORDS / np.maximum(word_counts, _LENGTH_NORM_WORDS))
    return SparseExamples(
        *_cap_term_frequencies(
            feature_indices[matches], np.searchsorted(matches, offsets)
        ),
        scales,
    )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, with per-text offsets and word counts."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    data, offsets = arrays.bytes_and_offsets(normalized)
    starts, lengths, offsets = arrays.find_flagged_spans(
        ~arrays.is_ascii_whitespace(data), offsets
    )
    hash_arrays = [arrays.hash_spans(data, starts, lengths)]
    for stem_bytes in _STEM_BYTES:
        hash_arrays.append(
            arrays.hash_spans(data, starts, np.minimum(lengths, stem_bytes))
            + np.uint64(stem_bytes)
        )
    return (
        np.stack(hash_arrays, axis=1).ravel().view(np.int64),
        offsets * len(hash_arrays),
        np.diff(offsets),
    )


def _cap_term_frequencies(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values in place and keep at most `_MAX_TERM_FREQUENCY` of each."""
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    row_indices = arrays.offsets_to_parent_indices(offsets)
    lag = _MAX_TERM_FREQUENCY
    keep_mask = np.ones(len(values), bool)
    keep_mask[lag:] = (values[lag:] != values[:-lag]) | (
        row_indices[lag:] != row_indices[:-lag]
    )
    return values[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]
