"""Test pipeline stages on synthetic documents with injected defects. Toxic terms are made up."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationqc.sources.scratch import materialize
from tests.builders import make_arrow_table, make_df, collect_sorted
from tests.llm.texts import generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_corpus(corpus_dir, rows, labels):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id BIGINT, toxic INT", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path, library_ids):
    rng = random.Random(9)
    texts = {id_: generate_text(rng, 150) for id_ in range(200)}
    toxic_ids = set(range(100, 130))
    texts |= {id_: texts[id_] + " blorgy zwumpf blorgy" for id_ in toxic_ids}
    passage = generate_text(rng, 60)
    texts |= {
        1: texts[0] + "\n",
        3: texts[2] + " and a little more",
        4: f"{texts[4]}ä{passage}é",
        5: f"Ĥ{passage}è{texts[5]}",
        6: f" {passage}\n",
        7: None,
        8: "",
        9: generate_text(rng, 100_000),
    }
    rows = [
        (id_, text, None, "made up", text and len(text) or None)
        for id_, text in texts.items()
    ]
    rows += [rows[10], (None, "no id", None, None, None)]
    corpus_dir = write_corpus(
        tmp_path, rows, [(id_, int(id_ in toxic_ids)) for id_ in range(0, 200, 2)]
    )

    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )
    remaining_ids, input_dtypes = set(texts), docs_df.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filters, [toxic_ids, {0, 8}, {3}, {6}], strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            remaining_ids - removed_ids,
        )
        ids = [id_ for (id_,) in collect_sorted(docs_df, "doc_id")]
        assert docs_df.dtypes == input_dtypes, name
        assert ids == sorted([*remaining_ids, *[10] * (name == "toxicity")]), name

    texts |= {4: texts[4].partition("ä")[0], 5: texts[5].partition("è")[2]}
    expected = [
        (id_, texts[id_], texts[id_] and len(texts[id_]))
        for id_ in sorted(remaining_ids)
    ]
    assert collect_sorted(docs_df, "doc_id", "text", "n_chars") == expected
    total_tokens = sum(
        count
        for (count,) in collect_sorted(pack(spark, docs_df, corpus_dir), "n_tokens")
    )
    assert total_tokens == sum(len(library_ids(text)) + 1 for _, text, _ in expected)


@pytest.mark.parametrize("texts, packed", [([], []), (["a b", "ab", "c"], [0, 2])])
def test_pipeline_runs_end_to_end(spark, tmp_path, texts, packed):
    corpus_dir = write_corpus(tmp_path, enumerate(texts), [])
    sequences = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(piece.doc_id for row in sequences for piece in row.pieces) == packed
