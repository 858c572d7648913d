import random

import pytest
from pyspark.sql import functions as F

from stationqc.llm import queries, queries_sql
from stationqc.llm.exact_dedup import find_exact_duplicates, sha256
from tests.builders import collect_sorted
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_document_with_most_code_points_then_smallest_id(spark):
    texts = {
        1: "ab",
        2: "a b",
        3: "a\tb",
        4: "a\u00a0b",
        5: None,
        6: "",
        7: " ",
        8: "Ab",
    }
    assert collect_sorted(
        find_exact_duplicates(documents(spark, texts)), *DEDUP_RESULT_COLUMNS
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
    ]


@pytest.mark.parametrize(
    "digest", [sha256, lambda _: F.lit("0")], ids=["sha256", "all collide"]
)
def test_skewed_edge_case_and_long_texts_match_brute_force(spark, digest):
    rng = random.Random(3)
    long_text = generate_text(rng, 400_000)
    pool = [*EDGE_CASE_TEXTS, *(generate_text(rng, 3, 4) for _ in range(40))]
    texts = [rng.choice(pool) for _ in range(600)] + [
        long_text,
        long_text + "\n",
        long_text + "x",
    ]
    texts += ["hot" + " " * rng.randrange(3) + "text" for _ in range(400)]
    texts = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    result_df = find_exact_duplicates(
        documents(spark, texts, parts=7), salts=3, digest=digest
    )
    assert collect_sorted(result_df, *DEDUP_RESULT_COLUMNS) == brute_force.exact_copies(
        texts
    )


def test_keeps_exactly_one_duplicate_row(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "same")] * 9 + [(2, "same")])
    )
    assert collect_sorted(result_df, "doc_id", "group_size", "kept") == (
        [(1, 10, False)] * 8 + [(1, 10, True), (2, 10, False)]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_data_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_copy_groups(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS_SQL, data_dir)
