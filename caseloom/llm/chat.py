"""Format chat transcripts for training, dropping those that are a prefix of another conversation.

A service that logs the full conversation on every request stores the early turns many times. To
deduplicate these snapshots, a rolling hash is computed after each turn. A conversation whose final
hash matches an intermediate hash of another is a prefix of it and is dropped with an anti-join.
The remaining conversations are rendered with a chat template.

Only native DataFrame expressions are used, with no Python UDFs. Turns are sorted and hashed in
bounded blocks regardless of their numbering, so only a rendered row holds a full conversation.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.frames import store

TURNS_PER_BLOCK = 1024
UNKNOWN_ROLE = "unknown"
# Column names for the two 64-bit halves of a 128-bit hash.
HASH_HALVES = ("high", "low")


class ChatTemplate(NamedTuple):
    """Template that renders a turn as ``before_role + role + before_text + text + after_text``.

    To prevent a role or text from injecting a fake turn, any ``markers`` it contains are escaped
    with a backslash after their first character.
    """

    before_role: str
    before_text: str
    after_text: str
    markers: tuple[str, ...] = ()


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of another.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are compared by role and text, and turn numbers are only used for ordering. Among
    duplicate conversations, the one with the smallest ID is kept.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``spans``. For loss masking, ``spans``
    holds each turn's ``role`` and the ``begin`` and ``end`` of its text as zero-based code point
    offsets. By default each conversation is a single row with part 0. If conversations may be too
    long for one row, set ``turns_per_part`` to split them into parts of that many turns. The parts
    concatenate to the full transcript, but no task ever has to assemble it.

    Null text is treated as empty and a null role as "unknown". Rows with a null ``conv_id`` are
    dropped, and duplicate rows count once. Turns with the same number are ordered by hash, and
    turns with a null number sort last. Empty input produces empty output.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    cleaned_df = turns_df.filter("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("number"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        _escape_markers(role, template).alias("role"),
        _escape_markers(text, template).alias("text"),
    )
    blocks_df = _build_hashed_blocks(cleaned_df)
    maximal_df = _find_maximal_conversations(blocks_df)
    if turns_per_part is None:
        retained_df = cleaned_df.join(maximal_df, "conv_id", "left_semi")
        group_keys = ["conv_id"]
    else:
        exploded_df = blocks_df.join(maximal_df, "conv_id", "left_semi").select(
            "*", F.posexplode("turns")
        )
        part = F.floor((F.col("before") + F.col("pos")) / turns_per_part).cast("int")
        turn_parts_df = exploded_df.select("conv_id", "col.*", part.alias("part"))
        retained_df = cleaned_df.join(turn_parts_df, ["conv_id", "number", "digest"])
        group_keys = ["conv_id", "part"]

    sorted_turns = F.sort_array(
        F.collect_set(F.struct("number", "digest", "role", "text"))
    )
    rendered_turns = F.transform("turns", lambda turn: _render_turn(turn, template))
    return (
        retained_df.groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            F.lit(0).alias("part") if turns_per_part is None else "part",
            F.size("turns").alias("n_turns"),
            F.array_join(rendered_turns, "").alias("text"),
            _compute_spans(F.col("turns"), template).alias("spans"),
        )
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    def escape(text: Column, marker: str) -> Column:
        return F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))

    return reduce(escape, template.markers, text)


def _build_hashed_blocks(df: DataFrame) -> DataFrame:
    """Group consecutive ``turns`` into blocks with a turn offset (``before``) and rolling hashes."""
    keys = ["conv_id", "number", "digest"]
    # The global sort spreads a long conversation across tasks, and the row IDs preserve its order.
    block_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(TURNS_PER_BLOCK)
    )
    df = store(df.select(*keys).distinct().orderBy(*keys).withColumn("block", block_id))
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_hashes(half: str) -> Column:
        """Return the rolling hash after each turn, starting from zero in each block."""
        turn_hashes = F.transform(
            "turns",
            lambda turn, i: F.xxhash64(
                F.lit(half), F.col("before") + i, turn["digest"]
            ),
        )
        return F.aggregate(
            turn_hashes,
            F.array(F.lit(0).cast("long")).cast("array<long>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1).bitwiseXOR(x)),
            lambda acc: F.slice(acc, 2, F.size(acc)),
        )

    return store(
        df.groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("number", "digest"))).alias("turns"))
        .withColumn(
            "before",
            F.coalesce(F.sum(F.size("turns")).over(preceding_window), F.lit(0)),
        )
        .withColumns({half: rolling_hashes(half) for half in HASH_HALVES})
        .select(
            *("conv_id", "turns", "before"),
            F.lead("block").over(conv_window).isNull().alias("is_last"),
            F.arrays_zip(*HASH_HALVES).alias("hashes"),
            *(
                F.coalesce(
                    F.bit_xor(F.element_at(half, -1)).over(preceding_window), F.lit(0)
                ).alias(half)
                for half in HASH_HALVES
            ),
        )
    )


def _find_maximal_conversations(blocks_df: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each distinct conversation that is not a prefix of another."""
    num_partitions = int(
        blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    prefixes_df = blocks_df.select(
        "*", F.posexplode("hashes").alias("index", "hash")
    ).select(
        "conv_id",
        (F.col("is_last") & (F.col("index") == F.size("hashes") - 1)).alias("is_whole"),
        *(
            F.col(half).bitwiseXOR(F.col("hash")[half]).alias(half)
            for half in HASH_HALVES
        ),
    )
    # A common prefix is a hot key in every task, so deduplicate with a salted two-stage aggregation.
    hashes_df = prefixes_df.withColumn(
        "salt", F.spark_partition_id() % math.isqrt(num_partitions)
    )
    for keys in ([*HASH_HALVES, "salt"], HASH_HALVES):
        hashes_df = hashes_df.groupBy("is_whole", *keys).agg(
            F.min("conv_id").alias("conv_id")
        )
    hashes_df = store(hashes_df)
    final_hashes_df = hashes_df.filter("is_whole")
    prefix_hashes_df = hashes_df.filter("not is_whole").select(*HASH_HALVES)
    return store(
        final_hashes_df.join(prefix_hashes_df, list(HASH_HALVES), "left_anti").select(
            "conv_id"
        )
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    before_role, before_text, after_text = map(F.lit, template[:3])
    return F.concat(before_role, turn["role"], before_text, turn["text"], after_text)


def _compute_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute each turn's text span, in chunks of about sqrt(n) turns since appends copy the array."""
    markup_len = len(template.before_role + template.before_text)
    suffix_len = len(template.after_text)
    chunk_size = F.ceil(F.sqrt(F.size(turns))).cast("int")

    def get_chunk(index: Column) -> Column:
        return F.slice(turns, index * chunk_size + 1, chunk_size)

    def rendered_length(turn: Column) -> Column:
        return markup_len + F.length(turn["role"]) + F.length(turn["text"]) + suffix_len

    def start_offsets(lengths: Column, base_offset: Column) -> Column:
        return F.aggregate(
            lengths,
            F.array(base_offset).cast("array<int>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def build_span(turn: Column, start: Column) -> Column:
        begin = start + markup_len + F.length(turn["role"])
        end = start + rendered_length(turn) - suffix_len
        return F.struct(
            turn["role"].alias("role"), begin.alias("begin"), end.alias("end")
        )

    def build_chunk_spans(offset: Column, index: Column) -> Column:
        return F.zip_with(
            get_chunk(index),
            start_offsets(F.transform(get_chunk(index), rendered_length), offset),
            build_span,
        )

    chunk_lengths = F.transform(
        F.sequence(F.lit(0), chunk_size - 1),
        lambda index: F.aggregate(
            get_chunk(index), F.lit(0), lambda acc, turn: acc + rendered_length(turn)
        ),
    )
    return F.flatten(
        F.transform(start_offsets(chunk_lengths, F.lit(0)), build_chunk_spans)
    )
