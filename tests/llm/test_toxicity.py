"""Tests for the toxicity classifier. The toxic terms are made-up nonsense words."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from stationqc.llm import queries
from stationqc.llm.pu_learning import SparseExamples, non_negative_risk
from stationqc.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TOXIC_WORDS = ["blorgy", "zwumpf", "quxling"]


def labels(spark, rows):
    return add_conflicting_columns(make_df(spark, "doc_id BIGINT, toxic INT", rows))


def make_one_hot_examples(*features):
    return SparseExamples(
        np.array(features), np.arange(len(features) + 1), np.ones(len(features))
    )


def test_risk_matches_supervised_risk_and_gradient_matches_finite_differences():
    positives = make_one_hot_examples(0)
    unlabelled = make_one_hot_examples(0, 1, 1, 1)
    weights = np.array([1.5, -0.5, 0.2])
    risk, gradient = non_negative_risk(weights, positives, unlabelled, 0.25)
    assert risk == pytest.approx(0.25 / (1 + np.exp(1.7)) + 0.75 / (1 + np.exp(0.3)))
    perturbed = [
        non_negative_risk(weights + 1e-6 * e, positives, unlabelled, 0.25)
        for e in np.eye(3)
    ]
    assert gradient == pytest.approx(
        [(new_risk - risk) / 1e-6 for new_risk, _ in perturbed], abs=1e-5
    )


def test_non_negative_correction_counteracts_overfitting_to_positives():
    positives = make_one_hot_examples(0)
    unlabelled = make_one_hot_examples(1, 1)
    risk, gradient = non_negative_risk(
        np.array([6.0, 0.0, -3.0]), positives, unlabelled, 0.5
    )
    assert risk >= 0 and gradient[0] > 0


def test_detects_unlabelled_toxic_texts_without_negative_labels(spark):
    rng = random.Random(8)
    texts = {id_: generate_text(rng, 40, 300) for id_ in range(500)}
    for id_ in range(0, 500, 5):
        texts[id_] += " " + " ".join(rng.choices(TOXIC_WORDS, k=3))
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1000))
    label_rows = [
        *((id_, 1) for id_ in range(0, 500, 15)),
        (0, 1),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    model = fit_toxicity(documents(spark, texts), labels(spark, label_rows), prior=0.2)

    long_text = generate_text(rng, 200_000, 300)
    rows = [
        *texts.items(),
        (2000, long_text),
        (2001, "BLORGY, you zwumpf!"),
        (5, texts[5]),
    ]
    actual = collect_sorted(score_toxicity(documents(spark, rows), model))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert [id_ for id_, _, toxic in actual if toxic] == [0, 5, *range(5, 500, 5), 2001]


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_without_usable_training_data(spark, known):
    docs_df = documents(spark, {1: None, 2: "words"})
    scores_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, known)))
    assert collect_sorted(scores_df, "doc_id", "predicted") == [(1, 0), (2, 0)]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, labels(spark, []), prior=0.1)
        ).count()
        == 0
    )


def test_held_out_precision_and_recall_on_sample_data(spark, large_data_dir):
    scores_pdf = queries.toxicity_scores(spark, large_data_dir).toArrow().to_pandas()
    expected_held_out = [
        zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in scores_pdf["doc_id"]
    ]
    assert scores_pdf["held_out"].tolist() == expected_held_out
    eval_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        pd.read_parquet(f"{large_data_dir}/labels.parquet")
    )
    true_positives = (eval_pdf["predicted"] & eval_pdf["toxic"]).sum()
    assert (
        true_positives / eval_pdf["predicted"].sum() > 0.95
        and true_positives / eval_pdf["toxic"].sum() > 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels_pdf["toxic"] ^= np.array(
        [zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in labels_pdf["doc_id"]]
    )
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores = (
        collect_sorted(queries.toxicity_scores(spark, str(path)))
        for path in (data_dir, tmp_path)
    )
    assert next(scores) == next(scores)
