"""Format conversations for training, with loss masks aligned by token offsets.

Each conversation is rendered in full and encoded once, so its tokens match those the model sees at
inference. The byte spans of the turns to train on are recorded during rendering, and each token is
mapped to a span by binary search on its offsets.

    [SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Each control string is a single token, so no token crosses a turn boundary. Turn text is escaped by
doubling backslashes and inserting a backslash after the first character of any control string.
"""

import functools
import itertools
import re
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationqc.llm import arrays
from stationqc.llm.batches import Batches, map_batches, stored
from stationqc.llm.tokens import MAX_BATCH_BYTES, Encoder, BroadcastTokenizer

Turn = tuple[str | None, str]
Spans = list[tuple[int, int]]

# Opening and closing markers per role. Any other role is written as ROLE_MARKER plus its name.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
    None: ("[TEXT]", "[/TEXT]"),
}
ROLE_MARKER = "[ROLE]"
FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, n_turns long, "
    "text string, token_ids array<int>, loss_mask array<boolean>"
)

_TURN_SORT_COLUMNS = ("conv_id", "section", "turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    *,
    learned_roles: Collection[str] = ("assistant",),
    learn_end_marker: bool = False,
    max_turns: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render, tokenize and build the loss mask for each conversation, given one row per turn.

    Returns `conv_id`, `n_turns`, the rendered `text`, its `token_ids` and their `loss_mask`. The
    mask covers the text of `learned_roles` turns, plus the closing token if `learn_end_marker`.

    A conversation longer than `max_turns` is split across tasks and returned as multiple rows.
    Concatenating them in `section`, `part` order gives the full text, ids and mask. Any other
    conversation is a single row with a null `section`.

    Turns are sorted by turn number, role and text, nulls last. Null text is treated as empty, null
    roles are preserved, and duplicate rows count as separate turns. Text is never truncated.
    Rows with a null id are dropped, extra columns are ignored, and empty input gives empty output.
    """
    tokenizer = BroadcastTokenizer(turns.sparkSession, tokenizer_path)
    normalized_turns = turns.filter(turns[id_col].isNotNull()).select(
        turns[id_col].cast("long").alias("conv_id"),
        turns[turn_col].cast("long").alias("turn"),
        turns[role_col].cast("string").alias("role"),
        F.coalesce(turns[text_col].cast("string"), F.lit("")).alias("text"),
    )
    # Materialize so that Spark knows the size and only broadcasts it if it is small.
    long_convs = stored(
        normalized_turns.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    section = F.call_function(
        "div", F.coalesce("turn", F.lit(2**63 - 1)), F.lit(max_turns)
    )
    sorted_turns = (
        normalized_turns.join(long_convs, "conv_id", "left")
        .withColumn("section", F.when(F.col("count").isNotNull(), section))
        .repartition("conv_id", "section")
        .sortWithinPartitions(*map(F.asc_nulls_last, _TURN_SORT_COLUMNS))
        .select("conv_id", "section", "role", "text")
    )

    def render_parts(batches: Batches, template: ChatTemplate) -> Iterator[tuple]:
        rows = itertools.chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for key, section_rows in itertools.groupby(rows, lambda row: row[:2]):
            take_next_part = functools.partial(_take_turns, section_rows, max_turns)
            for part, part_turns in enumerate(iter(take_next_part, [])):
                text, spans = template.render(
                    part_turns, learned_roles, learn_end_marker
                )
                yield text, spans, *key, part, len(part_turns)

    def format_partition(batches: Batches):
        template = tokenizer.load(ChatTemplate)
        for rendered_batch in _batch_rendered(render_parts(batches, template)):
            texts, spans, *keys = zip(*rendered_batch)
            yield *keys, texts, *template.encode(texts, spans)

    return map_batches(sorted_turns, format_partition, FORMATTED_SCHEMA)


class ChatTemplate:
    """Chat template that appends its control strings to a byte-level tokenizer's vocabulary."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.add_special_tokens(
            [*itertools.chain(*TURN_MARKERS.values()), ROLE_MARKER]
        )
        self._encoder = Encoder(tokenizer.to_str())
        longest_first = sorted(self._encoder.added_ids, key=len, reverse=True)
        control_pattern = "|".join(map(re.escape, longest_first))
        self._control = re.compile(f"({control_pattern})")
        self._control_start = re.compile(f"(?={control_pattern}).")

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no control strings."""
        text = text.replace("\\", "\\\\")
        return (
            self._control_start.sub(r"\g<0>\\", text)
            if self._control.search(text)
            else text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self,
        turns: Iterable[Turn],
        learned_roles: Collection[str],
        learn_end_marker: bool = False,
    ) -> tuple[str, Spans]:
        """Return the rendered conversation and the (start, end) byte spans to compute loss on."""
        pieces, spans, offset = [], [], 0
        for role, text in turns:
            opening, closing = TURN_MARKERS.get(role, TURN_MARKERS[None])
            if role not in TURN_MARKERS:
                opening = ROLE_MARKER + self.escape(role) + opening
            pieces.append(opening + self.escape(text) + closing)
            start = offset + len(opening.encode())
            offset = offset + len(pieces[-1].encode())
            if role in learned_roles:
                spans.append(
                    (start, offset if learn_end_marker else offset - len(closing))
                )
        return "".join(pieces), spans

    def parse(self, text: str) -> list[Turn]:
        """Parse a rendered conversation back into turns."""
        role_by_marker = {opening: role for role, (opening, _) in TURN_MARKERS.items()}
        _, *pieces = self._control.split(text)
        turns, custom_role = [], None
        for marker, content in zip(pieces[::2], pieces[1::2]):
            if marker in role_by_marker:
                turns.append(
                    (role_by_marker[marker] or custom_role, self.unescape(content))
                )
            custom_role = self.unescape(content) if marker == ROLE_MARKER else None
        return turns

    def encode(
        self, texts: Sequence[str], spans: Sequence[Spans]
    ) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and a mask of the tokens inside its sorted spans."""
        strings = pa.array(texts, pa.string())
        ids, list_offsets = self._encoder.encode(strings)
        # Token offsets and spans are both byte positions in the concatenation of all texts.
        byte_offsets = arrays.lengths_to_offsets(self._encoder.spelled_lengths[ids])
        _, text_starts = arrays.bytes_and_offsets(strings)
        if (byte_offsets[list_offsets] != text_starts).any():
            raise ValueError(
                "chat formatting needs a byte-level tokenizer that drops nothing"
            )
        global_spans = [
            np.add(span, start)
            for start, text_spans in zip(text_starts, spans)
            for span in text_spans
        ]
        span_starts, span_ends = np.array([(-1, -1), *global_spans]).T
        span_indices = np.searchsorted(span_starts, byte_offsets[:-1], "right") - 1
        mask = byte_offsets[1:] <= span_ends[span_indices]
        return arrays.list_array(ids.view(np.int32), list_offsets), arrays.list_array(
            mask, list_offsets
        )

    def decode(self, ids: pa.Array, masks: pa.Array | None = None) -> list[str]:
        """Decode each list of ids, or only those selected by `masks`, keeping control strings."""
        values = ids.flatten().to_numpy()
        offsets = arrays.lengths_to_offsets(ids.value_lengths())
        if masks is not None:
            flat_mask = masks.flatten().to_numpy(zero_copy_only=False)
            values = values[flat_mask]
            offsets = arrays.lengths_to_offsets(flat_mask)[offsets]
        return self._encoder.decode(values, offsets).to_pylist()


def _take_turns(rows: Iterator[tuple], count: int) -> list[Turn]:
    return [row[2:] for row in itertools.islice(rows, count)]


def _batch_rendered(rendered_rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_chars = [], 0
    for row in rendered_rows:
        batch.append(row)
        batch_chars += len(row[0])
        if batch_chars >= MAX_BATCH_BYTES // 2:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
