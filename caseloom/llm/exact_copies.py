"""Exact deduplication by sorting the full texts and comparing adjacent rows.

Sampled splitters range-partition the normalised text into ranges of about equal byte size. Spark's
external sort makes equal texts adjacent within a range, and a row starts a new group if its text
differs from the previous row's in any byte. Equality is never decided by a hash.

A splitter is a fixed-width key: the text's leading bytes, a content hash that separates texts with
a common prefix, and a salt that spreads duplicates of one text to avoid skew. A group with a third
of all rows is therefore spread over a third of the ranges. When a group spans a range boundary,
each fragment emits one copy of its text as the key for merging the fragments. Everything runs as
DataFrame expressions, with no Python UDFs.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.frames import store

PREFIX_BYTES = 24
HASH_BYTES = 8
TEXT_KEY_BYTES = PREFIX_BYTES + HASH_BYTES
SPLITTER_BYTES = TEXT_KEY_BYTES + HASH_BYTES
# Per-row sort overhead, in addition to the text itself.
ROW_BYTES = 64
RANGE_BYTES = 32 << 20
# Caps the splitter table sent to every task. Past this limit, ranges grow and their sorts spill.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 64


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def exact_duplicate_groups(
    documents: DataFrame,
    *columns: Column | str,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = lower_ascii,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Group rows whose full texts are identical after ``normalize`` and mark one per group to keep.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the id of the retained row),
    ``group_size``, ``kept`` and the given ``columns``, which may reference the normalised text as
    ``content``. ``keep`` selects the row with the ``smallest`` or ``largest`` id. ``range_bytes``
    affects only performance.

    Null text is treated as empty. Repeated rows are each counted, and exactly one row per group is
    kept even if several share its id. A row with a null id is kept only if all ids in its group are
    null. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce("text", F.lit(""))
    normalized_df = documents.withColumn("content", normalize(text)).select(
        "doc_id", "content", F.struct("doc_id", *columns).alias("carried")
    )
    # Sort the preferred id first. Unlike negation, bitwise NOT cannot overflow.
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    keep_order = F.struct(rank.isNull().alias("unnamed"), rank.alias("rank"))

    splitters = _sample_splitters(
        documents.select(text.alias("text")), normalize, range_bytes
    )
    runs_df = store(
        _group_adjacent_duplicates(
            _partition_by_range(normalized_df, splitters), keep_order
        )
    )
    merged_df = runs_df.join(
        _merge_boundary_groups(runs_df, keep_order), ["range", "run"], "left"
    )
    return merged_df.select(
        "doc_id",
        F.coalesce("best_id", "first_id").alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        (F.col("opens") & F.coalesce("has_best", F.lit(True))).alias("kept"),
        *(
            F.col("carried")[name].alias(name)
            for name in runs_df.schema["carried"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, with their original columns."""
    packed_df = documents.select(F.struct("*").alias("row"), "doc_id", "text")
    return (
        exact_duplicate_groups(packed_df, "row", **options)
        .filter("kept")
        .select("row.*")
    )


def _sort_key() -> Column:
    """Build a row's range partitioning key. Keys of equal texts differ only in the final salt."""

    def to_bytes(value: Column) -> Column:
        return F.unhex(F.lpad(F.hex(value), 2 * HASH_BYTES, "0"))

    prefix = F.rpad(F.col("content").cast("binary"), PREFIX_BYTES, F.lit(b"\0"))
    salt = F.xxhash64(F.monotonically_increasing_id())
    return F.concat(prefix, to_bytes(F.xxhash64("content")), to_bytes(salt))


def _sample_splitters(
    texts_df: DataFrame, normalize: Callable[[Column], Column], range_bytes: int
) -> list[bytes]:
    """Pick boundary keys for ranges of about equal byte size, using a size-weighted sample."""
    spark = texts_df.sparkSession
    row_size = F.octet_length("text") + ROW_BYTES
    total_bytes = texts_df.agg(F.sum(row_size)).first()[0] or 1
    min_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(max(math.ceil(total_bytes / range_bytes), min_ranges), MAX_RANGES)
    bytes_per_sample = total_bytes / (num_ranges * SAMPLES_PER_RANGE)

    sample_df = (
        texts_df.filter(F.rand(0) * bytes_per_sample < row_size)
        .select(normalize(F.col("text")).alias("content"), row_size.alias("weight"))
        .select(
            _sort_key().alias("key"),
            F.greatest("weight", F.lit(bytes_per_sample)).alias("stands_for"),
        )
    )
    # A single task sorts the sample: at most about MAX_RANGES * SAMPLES_PER_RANGE short keys.
    cumulative_bytes = F.sum("stands_for").over(
        Window.partitionBy(F.length("key")).orderBy("key")
    )
    range_id = F.floor(
        (cumulative_bytes - F.col("stands_for")) * num_ranges / total_bytes
    )
    boundaries_df = (
        sample_df.withColumn("share", range_id)
        .filter("share > 0")
        .groupBy("share")
        .agg(F.min("key"))
    )
    return sorted(bytes(key) for _, key in boundaries_df.collect())


def _partition_by_range(df: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Repartition by ``range``, setting ``cuts`` on rows whose group may span a range boundary."""
    search_depth = len(splitters).bit_length()
    # Pad both ends with sentinels so the bitwise binary search for the range id stays in bounds.
    splitter_table = F.lit(
        bytes(SPLITTER_BYTES) + b"".join(splitters) + b"\xff" * SPLITTER_BYTES
    )

    def get_splitter(index: Column, width: int) -> Column:
        start = F.least(index, F.lit(len(splitters) + 1)) * SPLITTER_BYTES + 1
        return F.substring(splitter_table, start, width)

    def advance_search(low: Column, step: Column) -> Column:
        return low + F.when(
            get_splitter(low + step, SPLITTER_BYTES) <= F.col("key"), step
        ).otherwise(0)

    def matches_splitter_text(index: Column) -> Column:
        return get_splitter(index, TEXT_KEY_BYTES) == F.substring(
            "key", 1, TEXT_KEY_BYTES
        )

    steps = F.lit([1 << level for level in reversed(range(search_depth))]).cast(
        "array<int>"
    )
    return (
        df.withColumn("key", _sort_key())
        .withColumn("range", F.aggregate(steps, F.lit(0), advance_search))
        .withColumn(
            "cuts",
            matches_splitter_text(F.col("range"))
            | matches_splitter_text(F.col("range") + 1),
        )
        .withColumn("head", F.substring("key", 1, PREFIX_BYTES))
        .drop("key")
        .repartitionById(len(splitters) + 1, "range")
    )


def _group_adjacent_duplicates(df: DataFrame, keep_order: Column) -> DataFrame:
    """Sort each range and compute the ``size`` and ``first_id`` of every ``run`` of equal texts."""
    # Partitioning by the prefix preserves the order and lets Spark buffer one prefix at a time.
    content_window = Window.partitionBy("head", "range").orderBy(
        "content", "preference"
    )
    cumulative_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = F.col("opens")
    run_window = Window.partitionBy("run", "range")
    return (
        df.withColumn("preference", keep_order)
        .withColumn(
            "opens", ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
        )
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn(
            "run", F.max(F.when(is_run_start, F.col("place"))).over(cumulative_window)
        )
        .select(
            *("doc_id", "carried", "range", "run", "opens"),
            F.when(is_run_start & F.col("cuts"), F.col("content")).alias("cut_content"),
        )
        .withColumns(
            {
                "size": F.count("*").over(run_window),
                "first_id": F.max(F.when(is_run_start, F.col("doc_id"))).over(
                    run_window
                ),
            }
        )
    )


def _merge_boundary_groups(runs_df: DataFrame, keep_order: Column) -> DataFrame:
    """Compute the group-wide ``total`` and ``best_id`` for boundary runs (up to two per range)."""
    groups_df = (
        runs_df.filter("cut_content is not null")
        .groupBy("cut_content")
        .agg(
            F.sum("size").alias("total"),
            F.min(F.struct(keep_order, "range", "doc_id")).alias("best"),
            F.collect_list(F.struct("range", "run")).alias("pieces"),
        )
    )
    return store(
        groups_df.select("total", "best", F.inline("pieces")).select(
            *("range", "run", "total"),
            F.col("best.doc_id").alias("best_id"),
            (F.col("range") == F.col("best.range")).alias("has_best"),
        )
    )
