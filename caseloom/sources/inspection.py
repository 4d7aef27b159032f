"""Profile delivered files before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.functions.counting import sum_where
from caseloom.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, parse_iso_date
from caseloom.schema import BATCH_DATE
from caseloom.sources.feed import MALFORMED_COLUMN, Feed

MILLISECONDS_PER_DAY = 86_400_000

# Candidate types, narrowest first. A column gets the first type compatible with all its values.
CELL_TYPES = ("int", "bigint", "double", "date")


def check_feed(feed: Feed, arrivals_df: DataFrame | None = None) -> DataFrame:
    """Report header mismatches, malformed record counts and arrival delay for each delivered file.

    ``arrivals_df`` is a delivery log with one ``arrived_at`` per ``file_name``. If it is omitted,
    the file's modification date in UTC is used as its arrival date.
    """
    files = feed.files()
    files_df = create_local_df(
        feed.spark,
        [
            (
                file.name,
                file.day,
                ",".join(file.missing_columns),
                ",".join(file.extra_columns),
                file.accepted,
                len(file.header),
                file.entry.modified // MILLISECONDS_PER_DAY,
            )
            for file in files
        ],
        f"file_name string, {BATCH_DATE} date, missing_columns string, extra_columns string,"
        " accepted boolean, width int, modified_on int",
    )
    if arrivals_df is None:
        files_df = files_df.withColumn(
            "arrived_at", F.date_from_unix_date("modified_on")
        )
    else:
        files_df = files_df.join(
            arrivals_df.select("file_name", "arrived_at"), "file_name", "left"
        )

    multiline_files = [file for file in files if file.multiline and file.header]
    lines_df = feed.read_lines(file for file in files if not file.multiline).filter(
        "trim(line) != ''"
    )
    cell_counts_df = lines_df.select(
        "file_name", "piece", _count_cells(F.col("line")).alias("cells")
    )
    # Multiline files need the CSV reader to find record boundaries.
    for file in multiline_files:
        cell_count = F.coalesce(
            _count_cells(F.col(MALFORMED_COLUMN)), F.lit(len(file.header))
        )
        cell_counts_df = cell_counts_df.union(
            feed.read_misfits(file).select(F.lit(file.name), F.lit(None), cell_count)
        )
    cell_counts_df = cell_counts_df.groupBy(*cell_counts_df.columns).agg(
        F.count("*").alias("lines")
    )
    cell_count = F.col("cells")
    header_width = F.col("width")
    metadata_columns = [
        "file_name",
        BATCH_DATE,
        "missing_columns",
        "extra_columns",
        "accepted",
    ]
    arrival_delay = F.datediff(F.col("arrived_at").cast("date"), BATCH_DATE).alias(
        "days_to_arrive"
    )
    return (
        files_df.join(cell_counts_df, "file_name", "left")
        .groupBy(*metadata_columns, arrival_delay)
        .agg(
            # Exclude each part file's header line. Headers never count as short or long.
            (sum_where(F.lit(True), "lines") - F.count_distinct("piece")).alias(
                "records"
            ),
            sum_where(cell_count < header_width, "lines").alias("short_records"),
            sum_where(cell_count > header_width, "lines").alias("long_records"),
        )
        .select(
            *metadata_columns,
            "records",
            "short_records",
            "long_records",
            "days_to_arrive",
        )
    )


def _count_cells(line: Column) -> Column:
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*"', "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def infer_column_types(feed: Feed) -> DataFrame:
    """Infer the narrowest type compatible with all values in each column of each CSV file.

    A single incompatible value widens the type, which reveals the days on which schema inference
    would produce different types. A column with no non-null values is inferred as ``string``.
    """
    files = feed.csv_files()
    columns_df = create_local_df(
        feed.spark,
        [
            (file.name, position, name)
            for file in files
            for position, name in enumerate(file.header, 1)
        ],
        "file_name string, column_no int, column_name string",
    )
    column_stats_df = (
        feed.read_cells(files)
        .select("file_name", F.posexplode("cells").alias("place", "cell"))
        .filter(F.col("cell").isNotNull())
        .groupBy("file_name", (F.col("place") + 1).alias("column_no"))
        .agg(
            F.count("*").alias("filled"),
            F.bit_and(_compatible_types_mask(F.col("cell"))).alias("fits"),
        )
    )
    compatible_types = [
        F.when(F.col("fits").bitwiseAND(_bits(name)) != 0, name) for name in CELL_TYPES
    ]
    return columns_df.join(column_stats_df, ["file_name", "column_no"], "left").select(
        *columns_df.columns,
        F.coalesce("filled", F.lit(0)).alias("filled_cells"),
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
    )


def _bits(*type_names: str) -> int:
    return sum(1 << CELL_TYPES.index(name) for name in type_names)


def _compatible_types_mask(cell: Column) -> Column:
    """Return a bitmask of the ``CELL_TYPES`` that can represent ``cell``."""
    integer_mask = (
        F.when(cell.try_cast("int").isNotNull(), _bits("int", "bigint", "double"))
        .when(cell.try_cast("long").isNotNull(), _bits("bigint", "double"))
        .otherwise(_bits("double"))
    )
    return (
        F.when(cell.rlike(INTEGER_PATTERN), integer_mask)
        .when(cell.rlike(DECIMAL_PATTERN), _bits("double"))
        .when(parse_iso_date(cell).isNotNull(), _bits("date"))
        .otherwise(0)
    )
