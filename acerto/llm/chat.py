"""Encode conversations as token IDs with a loss mask, and decode them.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. Role and text are tokenized
separately and special tokens are inserted as reserved IDs, so no token crosses a segment boundary
and content cannot inject a turn. Special token strings in content are also escaped, which keeps
the decoded text unambiguous.

Turns are ordered by `turn` (nulls last), then role and text. Duplicate rows are preserved. A null
role or text is treated as empty, and rows with a null `conv_id` form one conversation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from acerto.llm.documents import text_or_empty
from acerto.llm.execution import make_batched_udf
from acerto.llm.vocabulary import TURN_END, TURN_START, Vocabulary

_EXAMPLE_FIELDS = (
    "section long, part int, n_turns int, input_ids array<int>, loss_mask array<byte>"
)
_DECODED_SCHEMA = (
    "struct<formatted: string, turns: array<struct<role: string, text: string>>,"
    " loss_texts: array<string>>"
)
_TOKENS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """Loss masking options and size limits for training examples.

    Attributes:
        loss_roles: Roles whose text contributes to the loss.
        loss_on_turn_end: Whether the end-of-turn token for those roles also contributes.
        section_turns: Size of the turn number range in each section. Sections are processed
            independently, so a very long conversation does not skew a single task.
        part_tokens: Soft token limit per example. An example ends after the turn that reaches
            the limit, and the section continues in the next part.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    section_turns: int = 1024
    part_tokens: int = 1_000_000


def escape(text: Column) -> Column:
    """Escape special token strings by inserting a backslash into each `<|`, `<\\|` and so on."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_conversations(
    turns_df: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build training examples from `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns:
        A DataFrame with `conv_id`, `section`, `part`, `n_turns`, `input_ids` and `loss_mask`.
        Each conversation is one row unless it exceeds the template's limits, in which case section
        and part define the order of its rows. Unnumbered turns go in a null section, ordered last.
    """
    role = F.make_valid_utf8(F.coalesce("role", F.lit("")))
    sorted_df = (
        turns_df.select(
            "conv_id",
            F.floor(F.col("turn") / template.section_turns).alias("section"),
            "turn",
            F.url_encode(role).alias("role"),
            escape(F.make_valid_utf8(text_or_empty())).alias("text"),
            role.isin(list(template.loss_roles)).alias("is_learned"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .drop("turn")
    )
    conv_id_field = StructField("conv_id", sorted_df.schema["conv_id"].dataType)
    schema = StructType([conv_id_field, *StructType.fromDDL(_EXAMPLE_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        examples = _generate_examples(rows, vocabulary, template)
        for batch in _batch_by_size(
            examples, lambda x: len(x["input_ids"]), _TOKENS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return sorted_df.mapInArrow(encode_partition, schema)


def decode_examples(examples_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of `format_conversations` using only its token IDs and loss masks.

    Returns:
        A DataFrame with `conv_id`, `section`, `part`, `formatted` (the example as text), `turns`
        (each original `role` and `text`) and `loss_text` (all text that contributes to the loss,
        unescaped).
    """

    def decode(ids: list[int], mask: list[int]) -> dict:
        special_ids = [
            vocabulary.reserved_id(TURN_START),
            vocabulary.reserved_id(TURN_END),
        ]
        turn_spans = np.flatnonzero(np.isin(ids, special_ids)).reshape(-1, 2)
        loss_spans = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
        bodies = [vocabulary.decode(ids[start + 1 : end]) for start, end in turn_spans]
        return {
            "formatted": vocabulary.decode(ids),
            "turns": [
                dict(zip(("role", "text"), body.split("\n", 1))) for body in bodies
            ],
            "loss_texts": [
                vocabulary.decode(ids[start:end]) for start, end in loss_spans
            ],
        }

    def unescape_turn(turn: Column) -> Column:
        role = F.url_decode(turn["role"])
        text = unescape(turn["text"])
        return F.struct(role.alias("role"), text.alias("text"))

    decoded = make_batched_udf(decode, _DECODED_SCHEMA)("input_ids", "loss_mask")
    return examples_df.withColumn("decoded", decoded).select(
        "conv_id",
        "section",
        "part",
        "decoded.formatted",
        F.transform("decoded.turns", unescape_turn).alias("turns"),
        F.array_join(F.transform("decoded.loss_texts", unescape), "").alias(
            "loss_text"
        ),
    )


def _generate_examples(
    rows: Iterable[dict], vocabulary: Vocabulary, template: ChatTemplate
):
    """Yield examples from sorted turns, buffering only one example's tokens at a time."""
    start = [vocabulary.reserved_id(TURN_START)]
    end = [vocabulary.reserved_id(TURN_END)]
    newline = vocabulary.encode("\n")

    def encode_turn(turn: dict) -> list[tuple[list[int], bool]]:
        return [
            (start + vocabulary.encode(turn["role"]) + newline, False),
            (vocabulary.encode(turn["text"]), turn["is_learned"]),
            (end, turn["is_learned"] and template.loss_on_turn_end),
            (newline, False),
        ]

    def count_tokens(turn: list[tuple[list[int], bool]]) -> int:
        return sum(len(ids) for ids, _ in turn)

    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        parts = _batch_by_size(
            map(encode_turn, turns), count_tokens, template.part_tokens
        )
        for part, part_turns in enumerate(parts):
            features = _concat_segments(
                [segment for turn in part_turns for segment in turn]
            )
            example_key = {"conv_id": conv_id, "section": section, "part": part}
            yield {**example_key, "n_turns": len(part_turns), **features}


def _concat_segments(segments: list[tuple[list[int], bool]]) -> dict:
    """Concatenate segments into `input_ids` and `loss_mask`.

    Offsets are prefix sums of the segment lengths. The mask is a prefix sum of the loss flag
    deltas at those offsets.
    """
    token_lists, loss_flags = zip(*segments)
    offsets = np.cumsum([0, *map(len, token_lists)])
    mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(
        mask_deltas, offsets, np.diff(loss_flags, prepend=0, append=0).astype(np.int8)
    )
    return {
        "input_ids": np.concatenate([np.array(ids, np.int32) for ids in token_lists]),
        "loss_mask": np.cumsum(mask_deltas[:-1], dtype=np.int8),
    }


def _batch_by_size(items: Iterable, size_func, limit: int) -> Iterator[list]:
    """Yield batches of items, flushing each once its total size reaches or exceeds `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
