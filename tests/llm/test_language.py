import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stationqc.llm import language, queries
from stationqc.llm.language import fit_language_profiles, identify_languages
from tests.builders import make_df, collect_sorted
from tests.llm.texts import documents, add_conflicting_columns

# Synthetic training data.
TRAINING_EXAMPLES = [
    ("the weather of the north is colder than the weather of the south", "en"),
    ("das Wetter im Norden ist kälter als das Wetter im Süden", "de"),
    ("北の天気は南の天気より寒い", "ja"),
    ("the same as no language", None),
    (None, "fr"),
    ("12345", "numbers"),
]


def fit(spark, examples, parts=2, **options):
    df = make_df(spark, "text STRING, lang STRING", examples).repartition(parts)
    return fit_language_profiles(add_conflicting_columns(df), **options)


@pytest.mark.parametrize("n", [2, 3, 4])
def test_profile_equals_sum_of_ngram_vectors(n, monkeypatch):
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 4)
    texts = {"Abä, 12 abä!": "abä abä ", "": "", "...": "", "🙂x": "x "}
    expected = np.zeros((len(texts), 64))
    for row, normalized in enumerate(texts.values()):
        vectors = language.letter_vectors(
            np.array([*map(ord, " " * (n - 1) + normalized)]), 64
        )
        for start in range(len(normalized)):
            rotated = [
                np.roll(vectors[start + offset], n - 1 - offset) for offset in range(n)
            ]
            expected[row] += np.prod(rotated, axis=0)
    assert (language.compute_profiles(pa.array(list(texts)), 64, n) == expected).all()


def test_handles_edge_case_long_and_duplicate_rows(spark):
    model = fit(spark, TRAINING_EXAMPLES)
    assert model.languages == ("de", "en", "ja")
    assert (fit(spark, TRAINING_EXAMPLES, parts=5).prototypes == model.prototypes).all()
    rows = [
        (1, None),
        (2, ""),
        (3, "1 + 2 🙂"),
        (4, "天気は寒い"),
        (5, "IM SÜDEN"),
        (5, "IM SÜDEN"),
    ]
    rows.append((6, "im Süden " * 1000 + "the north " * 300_000))
    actual = collect_sorted(identify_languages(documents(spark, rows), model))
    assert [row[1] for row in actual] == ["und", "und", "und", "ja", "de", "de", "en"]
    assert [row[2] for row in actual[:3]] == [0, 0, 0] and all(
        0 < row[2] <= 1 for row in actual[3:]
    )


def test_breaks_ties_alphabetically(spark):
    model = fit(
        spark, [("same words", "zu"), ("same words", "af"), ("same words", "zu")]
    )
    assert collect_sorted(
        identify_languages(documents(spark, {1: "same words"}), model)
    ) == [(1, "af", 1)]


def test_handles_empty_input(spark):
    model = fit(spark, [])
    assert collect_sorted(
        identify_languages(documents(spark, {1: "words"}), model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit(spark, TRAINING_EXAMPLES, max_languages=2)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    predictions_pdf = queries.document_languages(spark, data_dir).toArrow().to_pandas()
    joined_pdf = pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        predictions_pdf, "outer", validate="1:1"
    )
    assert joined_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % id_) % 3 == 1 for id_ in joined_pdf["doc_id"]
    ]
    assert (joined_pdf["lang_pred"] == joined_pdf["lang"])[
        joined_pdf["held_out"]
    ].mean() > 0.98
