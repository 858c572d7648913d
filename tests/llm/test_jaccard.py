import itertools
import random
from collections import Counter

import pytest

from stationqc.llm import jaccard, queries, queries_sql
from stationqc.llm.components import find_connected_components
from stationqc.llm.jaccard import count_links, jaccard_components, jaccard_pairs
from tests.builders import make_df, collect_sorted
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = generate_text(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Build chains of edited texts near the similarity threshold, many sharing boilerplate."""
    rng = random.Random(4)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "one two",
        "ONE  two",
        "one",
    ]
    for _ in range(12):
        variants = [
            generate_text(rng, rng.randrange(8, 120))
            + rng.choice(["", f" {boilerplate}"])
        ]
        for _ in range(rng.randrange(25)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    texts += [
        f"{generate_text(rng, rng.randrange(20))} {boilerplate}" for _ in range(40)
    ]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize("n, threshold", [(5, "0.8"), (2, "0.55")])
def test_components_match_brute_force(spark, families, n, threshold):
    result_df = jaccard_components(documents(spark, families), n, float(threshold))
    assert collect_sorted(result_df) == brute_force.jaccard_components(
        families, n, threshold
    )


def test_pairs_and_link_counts_match_brute_force(spark, families):
    pairs_df, members_df = jaccard_pairs(documents(spark, families))
    set_id_by_doc = dict(collect_sorted(members_df, "doc_id", "set_id"))
    similar_pairs = brute_force.find_similar_pairs(families)
    expected = {
        (*sorted((set_id_by_doc[left], set_id_by_doc[right])), overlap)
        for (left, right), overlap in similar_pairs.items()
        if brute_force.shingle_set(families[left])
        != brute_force.shingle_set(families[right])
    }
    assert collect_sorted(pairs_df, "left_id", "right_id", "overlap") == sorted(
        expected
    )

    expected_counts = Counter(itertools.chain(*similar_pairs))
    actual_counts = collect_sorted(
        count_links(pairs_df, members_df.union(members_df)), "doc_id", "n_links"
    )
    assert actual_counts == sorted(
        (id_, expected_counts[id_]) for id_ in [*set_id_by_doc] * 2
    )
    assert count_links(pairs_df.limit(0), members_df.limit(0)).count() == 0


def test_threshold_is_inclusive_and_duplicate_rows_are_preserved(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(count, " ".join(words[:count])) for count in (7, 8, 9, 9)]
    result_df = jaccard_components(documents(spark, rows))
    assert collect_sorted(result_df) == [(7, 3, 7), (8, 4, 8), (9, 5, 8), (9, 5, 8)]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 40)
    texts = [original, *(apply_random_edits(rng, original, 1) for _ in range(1000))]
    texts += [f"{generate_text(rng, 60)} {passage}" for _ in range(1000)]
    pair_counts = []
    original_links = jaccard._VerticalJoin.links

    def links_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(jaccard._VerticalJoin, "links", links_spy)
    actual = collect_sorted(
        jaccard_components(documents(spark, enumerate(texts))), "doc_id", "component_id"
    )
    assert actual == [(id_, 0 if id_ <= 1000 else id_) for id_ in range(len(texts))]
    assert sum(pair_counts) < 5 * 1000


@pytest.mark.parametrize("hub", [-1, 5000])
def test_salting_distributes_hub_pairs_evenly(spark, hub):
    hub_pairs = [tuple(sorted((hub, other))) for other in range(2560)]
    pairs_df = make_df(spark, "left_id BIGINT, right_id BIGINT", [*hub_pairs, (1, 2)])
    salted_pairs = collect_sorted(
        jaccard._salt_pairs_by_hub(pairs_df, jaccard._find_skewed_documents(pairs_df))
    )
    assert sorted(tuple(sorted(row[:2])) for row in salted_pairs) == sorted(
        [*hub_pairs, (1, 2)]
    )
    salt_counts = Counter(salt for _, hub_id, salt in salted_pairs if hub_id == hub)
    assert (
        sorted(salt_counts) == list(range(10))
        and salt_counts.total() == 2560
        and max(salt_counts.values()) < 320
    )


def test_salting_does_not_change_pairs(spark, families, monkeypatch):
    docs_df = documents(spark, families)
    unsalted = collect_sorted(jaccard_pairs(docs_df)[0])
    monkeypatch.setattr(jaccard, "_PAIRS_PER_SALT", 2)
    assert collect_sorted(jaccard_pairs(docs_df)[0]) == unsalted


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_chains_stars_and_self_loops_resolve_to_smallest_node(spark):
    nodes = random.Random(6).sample(range(1000), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[199], node) for node in nodes[100:200]),
    ]
    roots = brute_force.connected_components(nodes, edges)
    result_df = find_connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges + edges[:5])
    )
    assert collect_sorted(result_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_sample_data_matches_reference_sql(spark, data_dir):
    result_df = queries.near_copy_groups(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
