"""Convert chat logs into training text using only DataFrame functions.

A service that logs the full history with every request stores one dialogue as many conversations,
each a prefix of the next. A rolling hash over the turns identifies every prefix, and an anti-join
drops conversations that are a prefix of a longer one. Deduplication runs on digests, so the text
itself is shuffled only for rendering.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wirewatch.llm.frames import filter_by_keys, settle, sanitize_text
from wirewatch.operators.running import with_running_aggregates

_HASH_COLUMNS = ("left_hash", "right_hash")
_DIGEST_BYTES = 16
_SPAN_BITS = 10


class ChatTemplate(NamedTuple):
    """Delimiters for rendering a turn as ``opening + role + separator + text + closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the maximal conversations in a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns`` (for the whole conversation), ``n_copies`` (the
    number of identical conversations; the lowest id is kept) and ``text``. Conversations with more
    than ``turns_per_part`` turns are split into parts, numbered from 0, so that no single row or
    task has to hold an entire long conversation.

    Turns are compared by role and text; turn numbers only determine the order. Duplicate rows count
    once. Ties on turn number are broken by content digest, and null turn numbers sort last. A null
    role defaults to ``unknown`` and a null text to the empty string. Rows with a null ``conv_id``
    and any extra columns are ignored.
    """
    turn_number = col("turn").cast("long")
    clean_turns = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        struct(turn_number.isNull().alias("late"), turn_number.alias("number")).alias(
            "turn"
        ),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        sanitize_text().alias("text"),
    )
    clean_turns = clean_turns.withColumn(
        "digest", _turn_digest(col("role"), col("text"))
    )
    numbered_turns = settle(_number_turns(clean_turns.drop("role", "text").distinct()))
    last_part = floor((col("n_turns") - 1) / turns_per_part).cast("int")
    maximal_parts = settle(
        _find_maximal_conversations(numbered_turns).withColumn(
            "part", explode(sequence(lit(0), last_part))
        )
    )

    rendered = _render_turns(col("turns"), template).alias("text")
    return (
        _with_parts(clean_turns, numbered_turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(collect_set(struct("turn", "role", "text")).alias("turns"))
        .join(maximal_parts, ["conv_id", "part"])
        .select("conv_id", "part", "n_turns", "n_copies", rendered)
    )


def _turn_digest(role: Column, text: Column) -> Column:
    content = concat_ws(":", length(role), role, text)
    return substring(unhex(sha2(content, 256)), 1, _DIGEST_BYTES)


def _with_parts(
    turns: DataFrame, numbered_turns: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add a ``part`` column to each turn. Only multi-part conversations need the lookup join."""
    conv_id = col("conv_id")
    multi_part_ids = settle(
        numbered_turns.where(col("place") == turns_per_part + 1).select(conv_id)
    )
    part = floor((col("place") - 1) / turns_per_part).cast("int").alias("part")
    part_lookup = numbered_turns.where(col("n_turns") > turns_per_part).select(
        conv_id, "turn", "digest", part
    )
    multi_part_turns = filter_by_keys(turns, conv_id, multi_part_ids).join(
        part_lookup, ["conv_id", "turn", "digest"]
    )
    single_part_turns = filter_by_keys(
        turns, conv_id, multi_part_ids, "anti"
    ).withColumn("part", lit(0))
    return single_part_turns.unionByName(multi_part_turns)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Sort an array of turns and render it as one string using the chat template."""
    opening, separator, closing = map(lit, template)

    def render_with_sort_key(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        rendered = concat(opening, role, separator, text, closing).alias("rendered")
        return struct(
            turn["turn"].alias("turn"),
            _turn_digest(role, text).alias("digest"),
            rendered,
        )

    return array_join(
        sort_array(transform(turns, render_with_sort_key))["rendered"], ""
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1, distributing long conversations across tasks."""
    digest_prefix = when(col("turn.late"), substring("digest", 1, 2))
    bucket = struct(
        "turn.late",
        shiftright("turn.number", _SPAN_BITS).alias("numbers"),
        digest_prefix.alias("digests"),
    )
    unit_counts = turns.withColumn("turns", lit(1))
    running_counts = with_running_aggregates(
        unit_counts, ["turns"], keys=["conv_id"], order=["turn", "digest"], span=bucket
    )
    return running_counts.select(
        *turns.columns,
        col("turns_so_far").alias("place"),
        col("turns_overall").alias("n_turns"),
    )


def _find_maximal_conversations(numbered_turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that no other extends.

    A prefix's 128-bit hash is the previous prefix's hash XOR a hash of its last turn and position.
    """
    turn_hashes = numbered_turns.select(
        "conv_id",
        "place",
        "n_turns",
        *(
            xxhash64(lit(hash_col), "place", "digest").alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
    )
    bucket = shiftright("place", _SPAN_BITS)
    prefix_hashes = with_running_aggregates(
        turn_hashes,
        _HASH_COLUMNS,
        keys=["conv_id"],
        order=["place"],
        span=bucket,
        combine=bit_xor,
    )
    prefix_keys = ["place", *(f"{hash_col}_so_far" for hash_col in _HASH_COLUMNS)]
    is_last_turn = col("place") == col("n_turns")
    return (
        prefix_hashes.where(is_last_turn)
        .groupBy(*prefix_keys)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(
            prefix_hashes.where(~is_last_turn).select(*prefix_keys).distinct(),
            prefix_keys,
            "anti",
        )
        .select("conv_id", col("place").alias("n_turns"), "n_copies")
    )
