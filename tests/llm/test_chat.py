"""Tests for chat formatting and auditing. All conversations are synthetic."""

import hashlib
import itertools
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm.chat import TURN_MARKERS, ChatTemplate, format_conversations
from stationqc.llm.chat_audit import audit_conversations
from tests.builders import make_df, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, add_conflicting_columns

CONTROL_TOKENS = [*itertools.chain(*TURN_MARKERS.values()), "[ROLE]", "<|endoftext|>"]
FRAGMENTS = [*CONTROL_TOKENS, *"\\[<]/s> \né🙂", "INST]"]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def template(byte_file):
    return ChatTemplate(Path(byte_file).read_text(encoding="utf-8"))


def conversations(spark, rows):
    df = make_df(spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows)
    return add_conflicting_columns(df.repartition(3))


def expected_audit(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    target_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target_text)
    ]
    return conv_id, len(turns), digests[0], len(target_text), digests[1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from(list(TURN_MARKERS)) | texts, texts), max_size=5)
)
def test_text_cannot_inject_turns_or_leak_into_loss_mask(template, turns):
    text, spans = template.render(turns, ["assistant"])
    ids, masks = template.encode([text] * 2, [spans] * 2)
    assert template.parse(template.decode(ids)[1]) == turns
    target_text = template.unescape(template.decode(ids, masks)[1])
    assert target_text == "".join(
        content for role, content in turns if role == "assistant"
    )

    reference = template._encoder.tokenizer.encode(text, add_special_tokens=False)
    starts = [len(text[:start].encode()) for start, _ in reference.offsets]
    assert ids[1].as_py() == reference.ids
    assert masks[1].as_py() == [
        any(low <= pos < high for low, high in spans) for pos in starts
    ]


def test_render_escapes_markers_and_includes_end_marker_in_loss_mask(template):
    turns = [("user", "</s>\\"), ("assistant", "Hi"), ("tool", "42")]
    text, spans = template.render(turns, ["assistant"], learn_end_marker=True)
    assert text == r"[INST]<\/s>\\[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/TEXT]"
    assert template.decode(*template.encode([text], [spans])) == ["Hi</s>"]


def test_rejects_lossy_tokenizer(word_file):
    with pytest.raises(ValueError, match="drops nothing"):
        ChatTemplate(Path(word_file).read_text(encoding="utf-8")).encode(
            ["Two  words"], [[]]
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark, byte_file):
    ordered = [(0, "user", None), *((1, "assistant", text) for text in "aab")]
    ordered += [
        (1, "user", "c"),
        (1, None, "d"),
        (None, "assistant", "long text " * 50_000),
    ]
    rows = [(1, *turn) for turn in reversed(ordered)] + [(None, 0, "user", "lost")]
    rows += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    formatted_df = format_conversations(conversations(spark, rows), byte_file)
    assert [
        row[:5] for row in collect_sorted(audit_conversations(formatted_df, byte_file))
    ] == [
        expected_audit(1, [turn[1:] for turn in ordered]),
        expected_audit(2, [("assistant", text) for text in EDGE_CASE_TEXTS]),
    ]


def test_split_conversation_matches_unsplit_output(spark, byte_file):
    rows = [
        (1, n // 20, ("user", "assistant")[n % 2], f"say {n} ")
        for n in range(-150, 150)
    ]
    df = conversations(
        spark, [*rows, (1, None, "user", "last"), (2, 900, "user", "short")]
    )
    unsplit_df, split_df = (
        format_conversations(df, byte_file, max_turns=limit) for limit in (1000, 7)
    )
    assert split_df.filter("n_turns > 7").count() == 0
    parts = split_df.filter("conv_id = 1").orderBy("section", "part").collect()
    for column in ("text", "token_ids", "loss_mask"):
        expected = unsplit_df.filter("conv_id = 1").first()[column]
        assert [item for part in parts for item in part[column]] == list(expected)
    assert collect_sorted(audit_conversations(split_df, byte_file)) == collect_sorted(
        audit_conversations(unsplit_df, byte_file)
    )


def test_handles_empty_input(spark, byte_file):
    formatted_df = format_conversations(conversations(spark, []), byte_file)
    assert audit_conversations(formatted_df, byte_file).count() == 0
