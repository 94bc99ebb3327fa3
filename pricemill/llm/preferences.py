"""Formatting and tokenization of chosen/rejected conversation pairs for preference training."""

import itertools
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pricemill.llm.expressions import bind, prefix_scan, text_or_empty
from pricemill.llm.vocabulary import Vocabulary
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.session import materialize

SIDES = ("chosen", "rejected")
_ROWS_PER_STEP = 256
_TOKENS_TYPE = pa.struct(
    {"prompt_ids": pa.list_(pa.int32())}
    | {
        f"{side}_{name}": pa.list_(dtype)
        for side in SIDES
        for name, dtype in (("ids", pa.int32()), ("mask", pa.int8()))
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening`` (formatted with the role), the text, ``closing`` and a newline.

    The loss covers the text and closing of ``trained_role`` turns. Any ``marker`` inside a role or text is
    escaped by inserting a space, so that content cannot inject a fake turn.
    """

    opening: str = "<|%s|>\n"
    closing: str = "<|endoftext|>"
    marker: str = "<|"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_turns: int = 1024,
) -> DataFrame:
    """Pair chosen and rejected conversations by id and split each pair into a prompt and two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. The common prefix of ``shared_turns`` turns with
    equal role and text is rendered once as ``prompt``. The remaining turns become the ``chosen`` and ``rejected``
    completions. ``chosen_spans`` and ``rejected_spans`` are their loss masks as code point ranges, and a pair is
    ``usable`` if both are non-empty. Identical conversations go entirely into the prompt, and a missing side is
    treated as empty.

    Each row covers ``piece_turns`` turn numbers to bound task memory. Longer conversations continue in rows with
    a higher ``piece``, whose texts can be concatenated. Turns are sorted by number (nulls first), then by role
    and text, and duplicate rows are removed. A null text is treated as empty and a null role as ``unknown``. Turns
    with a null ``conv_id`` are dropped. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    chosen, rejected = (
        turns.select("conv_id", "turn", "role", "text", lit(side).alias("side"))
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    return format_preference_turns(chosen.union(rejected), template, piece_turns)


def format_preference_turns(
    labelled_turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_turns: int = 1024,
) -> DataFrame:
    """Like ``format_preferences``, for one table whose ``side`` column labels each turn ``chosen`` or ``rejected``.

    Turns with a null or unrecognized side are dropped. This layout is cheaper when both sides of a pair are
    co-located: they are then shuffled as a single row, in which their shared content compresses well.
    """
    turn = struct(
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = labelled_turns.where(
        isnotnull("conv_id") & col("side").isin(*SIDES)
    ).select(
        "conv_id",
        expr(f"coalesce(turn div {piece_turns}, 0) AS piece"),
        *(when(col("side") == side, turn).alias(side) for side in SIDES),
    )
    chunks = broadcast_or_salted_join(
        _compare_sides(turns),
        materialize(_find_long_pair_divergence(turns)),
        ["conv_id"],
        compute_salt("piece"),
    )
    with_prefix_length = chunks.withColumn(
        "shared_turns", expr("if(piece > fork_piece, 0, agreeing)")
    )

    prefix_length = col("shared_turns")
    rendered = with_prefix_length.select(
        "conv_id",
        "piece",
        "shared_turns",
        _render_turns(F.slice("chosen", 1, prefix_length), template).alias("prompt"),
        *(
            _render_turns(F.slice(side, prefix_length + 1, size(side)), template).alias(
                side
            )
            for side in SIDES
        ),
    )
    return rendered.selectExpr(
        "conv_id",
        "piece",
        "shared_turns",
        *(f"{part}.text AS {part}" for part in ("prompt", *SIDES)),
        *(f"{side}.spans AS {side}_spans" for side in SIDES),
        "size(chosen.spans) > 0 AND size(rejected.spans) > 0 AS usable",
    )


def with_tokens(pairs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prompt_ids`` and, for each completion, its ``_ids`` and a ``_mask`` that is 1 where the loss applies.

    Texts are split at span boundaries before encoding, so no token is partially masked. Existing columns
    with these names are replaced.
    """

    @arrow_udf(from_arrow_type(_TOKENS_TYPE))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for batch in batches:
            encode = encode or vocabulary.encoder()
            for offset in range(0, len(batch), _ROWS_PER_STEP):
                rows = batch[offset : offset + _ROWS_PER_STEP].to_pylist()
                yield pa.array(
                    [_tokenize_pair(pair, encode) for pair in rows], _TOKENS_TYPE
                )

    texts = struct("prompt", *SIDES, *(f"{side}_spans" for side in SIDES))
    tokenized = pairs.drop(*_TOKENS_TYPE.names).select(
        struct("*").alias("pair"), tokenize(texts).alias("tokens")
    )
    return tokenized.select("pair.*", "tokens.*")


def _compare_sides(turns: DataFrame) -> DataFrame:
    """Collect both sides of each ``piece`` into sorted arrays, with their common prefix length as ``agreeing``."""
    turns_match_sql = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    return (
        turns.groupBy("conv_id", "piece")
        .agg(*(sort_array(collect_set(side)).alias(side) for side in SIDES))
        .withColumn(
            "agreeing",
            expr(
                f"int(array_position(array_append({turns_match_sql}, false), false) - 1)"
            ),
        )
    )


def _find_long_pair_divergence(turns: DataFrame) -> DataFrame:
    """Return the first ``piece`` in which the sides differ, for the rare pairs that span multiple pieces."""
    long_conv_ids = materialize(turns.where("piece != 0").select("conv_id").distinct())
    return (
        _compare_sides(
            broadcast_or_salted_join(
                turns, long_conv_ids, ["conv_id"], compute_salt("piece"), "inner"
            )
        )
        .where("agreeing < greatest(size(chosen), size(rejected))")
        .groupBy("conv_id")
        .agg(F.min("piece").alias("fork_piece"))
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render an array of turns into a struct of ``text`` and the ``spans`` where the loss applies."""

    def escape_marker(value: Column) -> Column:
        return replace(
            value,
            lit(template.marker),
            lit(f"{template.marker[0]} {template.marker[1:]}"),
        )

    def build_turn_parts(turn: Column) -> Column:
        return struct(
            format_string(template.opening, escape_marker(turn["role"])).alias("head"),
            concat(escape_marker(turn["text"]), lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def assemble(parts: Column) -> Column:
        lines = transform(
            parts, lambda part: concat(part["head"], part["body"], lit("\n"))
        )

        def build_loss_span(line_end: Column, i: Column) -> Column:
            start = line_end - 1 - length(parts[i]["body"])
            end = line_end - 1
            return when(
                parts[i]["trained"], struct(start.alias("start"), end.alias("end"))
            )

        spans = transform(
            prefix_scan(transform(lines, length), operator.add), build_loss_span
        )
        return struct(
            array_join(lines, "").alias("text"), array_compact(spans).alias("spans")
        )

    return bind(transform(turns, build_turn_parts), assemble)


def _tokenize_pair(pair: dict, encode: Callable[[str], list[int]]) -> dict:
    tokens = {"prompt_ids": encode(pair["prompt"])}
    for side in SIDES:
        boundaries = [
            0,
            *(offset for span in pair[f"{side}_spans"] for offset in span.values()),
            len(pair[side]),
        ]
        segments = [
            encode(pair[side][start:end])
            for start, end in itertools.pairwise(boundaries)
        ]
        tokens[f"{side}_ids"] = [token for segment in segments for token in segment]
        tokens[f"{side}_mask"] = [
            i % 2 for i, segment in enumerate(segments) for _ in segment
        ]
    return tokens
