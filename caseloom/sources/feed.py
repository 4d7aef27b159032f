"""Read the feed: a landing directory that receives one CSV file of diagnosis records per day.

Producers reorder, add and omit columns, so each file is parsed using its own header. Files with
the same header are scanned together, and all cells are read as strings so that nothing is lost
before archiving. A large file may be a directory of part files, each starting with the header.
"""

import csv
import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caseloom.common.files import FileStatus, FileSystem, is_hidden, escape_glob
from caseloom.common.literal import create_local_df
from caseloom.operators.validation import conform_types, missing_columns
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS, get_batch_keys

# A daily file is named health_data_<yyyyMMdd>.csv.
DAILY_PREFIX = "health_data_"
DAILY_SUFFIX = ".csv"
DAILY_NAME_PATTERN = re.compile(f"{DAILY_PREFIX}([0-9]{{8}}){re.escape(DAILY_SUFFIX)}")

# Quotes inside a quoted cell are doubled; backslashes and surrounding spaces are preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Marker file indicating that a directory's part files may have line breaks inside quoted cells.
MULTILINE_MARKER = "_multiline"

# Spark's CSV reader skips lines with no visible character, except in multiline mode.
VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"
# The first comparison short-circuits on the first byte for nearly every line.
IS_CONTROL_LINE = (
    f"value < '!' and value not rlike r'{VISIBLE_CHAR_PATTERN}' and trim(value) != ''"
)
HEADERS_BY_FILE_TYPE = "map<string, struct<name string, width int>>"

EXTRA_CELLS = "extra_cells"
MALFORMED_COLUMN = "misfit"
Header = tuple[str, ...]


class MissingFileError(FileNotFoundError):
    """Raised when the feed has no file for the requested date."""


def daily_file_name(day: date) -> str:
    return f"{DAILY_PREFIX}{day.isoformat().replace('-', '')}{DAILY_SUFFIX}"


def parse_file_date(file_name: str) -> date | None:
    """Parse the date from a daily file name, or return None for any other name."""
    match = DAILY_NAME_PATTERN.fullmatch(file_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


@dataclass(frozen=True)
class FeedFile:
    """A file in the feed. ``revision`` is its delivery version, set when a store registers it."""

    entry: FileStatus
    feed: "Feed" = field(repr=False, compare=False)
    revision: int | None = None

    @property
    def name(self) -> str:
        return self.entry.name

    @property
    def path(self) -> str:
        return f"{self.feed.root}/{self.name}"

    @property
    def in_pieces(self) -> bool:
        return self.entry.is_folder

    @property
    def is_empty(self) -> bool:
        return not self.in_pieces and not self.entry.size

    @property
    def day(self) -> date | None:
        return parse_file_date(self.name)

    @property
    def is_csv(self) -> bool:
        return self.name.endswith("csv")

    @cached_property
    def contents(self) -> list[FileStatus]:
        """The part files and markers of a directory, or the file itself for a single file."""
        return (
            sorted(self.feed.system.entries(self.path))
            if self.in_pieces
            else [self.entry]
        )

    @property
    def fingerprint(self) -> str:
        """A hash that changes when a part file is added or removed, or its size or mtime changes."""
        return hashlib.sha256(
            repr(list(map(tuple, self.contents))).encode()
        ).hexdigest()

    @property
    def multiline(self) -> bool:
        return self.feed.multiline or any(
            entry.name == MULTILINE_MARKER for entry in self.contents
        )

    @cached_property
    def source(self) -> tuple[str, bool]:
        """The path for Spark to read, and whether it is read as a directory of part files.

        Spark skips hidden files but reads files inside a hidden directory, so a hidden file is
        aliased into such a directory. Tasks then read its splits in place, as with any other file.
        """
        if self.in_pieces or not is_hidden(self.name):
            return escape_glob(self.path), self.in_pieces
        return (
            escape_glob(self.feed.system.alias(self.path, f"{self.name}/piece.csv")),
            True,
        )

    @cached_property
    def header(self) -> Header:
        """The column names, or an empty tuple if the file is empty or starts with a blank line."""
        path = self.path
        if self.in_pieces:
            non_empty_parts = (
                entry
                for entry in self.contents
                if entry.size and not is_hidden(entry.name)
            )
            if (first_part := next(non_empty_parts, None)) is None:
                return ()
            path = f"{path}/{first_part.name}"
        line = self.feed.system.first_line(path)
        return tuple(next(csv.reader([line]))) if line.strip(" ") else ()

    @property
    def missing_columns(self) -> list[str]:
        return missing_columns(self.header)

    @property
    def extra_columns(self) -> list[str]:
        return [name for name in self.header if name not in RECORD_COLUMNS]

    @property
    def accepted(self) -> bool:
        """Whether this is a daily file with all required columns."""
        return self.day is not None and not self.missing_columns


class Feed:
    """Lists and reads the feed files in ``root``.

    ``multiline`` allows line breaks inside quoted cells for all files, not just those with the
    multiline marker. It is off by default because Spark must then read each file or part file in
    a single task.

    Empty and space-only lines are not records. Lines of tabs or other control characters are, but
    Spark's CSV reader drops them, so a separate text scan recovers them. If producers are known
    not to write such lines, set ``control_lines=False`` to skip that second scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        multiline: bool = False,
        control_lines: bool = True,
    ):
        self.spark = spark
        self.multiline = multiline
        self.control_lines = control_lines
        self.system = FileSystem(spark, root)
        self.root = self.system.qualified(root)

    def files(self) -> list[FeedFile]:
        """List all delivered files, sorted by name."""
        return [
            FeedFile(entry, self) for entry in sorted(self.system.entries(self.root))
        ]

    def csv_files(self) -> list[FeedFile]:
        return [file for file in self.files() if file.is_csv]

    def daily_files(self, through: date | None = None) -> list[FeedFile]:
        """List the daily files in date order, up to and including ``through``."""
        return [
            file
            for file in self.files()
            if file.day and file.day <= (through or date.max)
        ]

    def daily_file(
        self, day: date, listing: Iterable[FeedFile] | None = None
    ) -> FeedFile:
        """Return the file for ``day``. Pass ``listing`` to avoid listing the feed again."""
        for file in self.files() if listing is None else listing:
            if file.day == day:
                return file
        raise MissingFileError(f"{self.root} has no file {daily_file_name(day)}")

    def read_records(self, files: Iterable[FeedFile]) -> DataFrame:
        """Read ``file_name``, the required columns as strings, and a map of non-null extra cells.

        Required columns that are missing from a header are null.
        """
        required_exprs = [
            f"if(name = '{column}', cell, null)" for column in RECORD_COLUMNS
        ]
        extra_expr = f"if(name in {RECORD_COLUMNS}, null, map(name, cell))"
        return self._scan(files, _record_columns, [*required_exprs, extra_expr])

    def read_days(self, files: Iterable[FeedFile]) -> DataFrame:
        """Read records from daily files, replacing the file name with ``batch_date``."""
        batch_date = F.to_date(
            F.substring("file_name", len(DAILY_PREFIX) + 1, 8), "yyyyMMdd"
        )
        return self.read_records(files).select(
            batch_date.alias(BATCH_DATE), *RECORD_COLUMNS, EXTRA_CELLS
        )

    def read_cells(self, files: Iterable[FeedFile]) -> DataFrame:
        """Read ``file_name`` and ``cells``, an array with one element per header column."""
        return self._scan(
            files,
            lambda _, cells: [F.array(*cells).cast("array<string>").alias("cells")],
            ["concat(array(cell), array_repeat(string(null), width - 1))"],
        )

    def read_lines(self, files: Iterable[FeedFile]) -> DataFrame:
        """Read each raw ``line``, headers included, with ``file_name`` and part file (``piece``)."""
        scans = [
            create_local_df(
                self.spark, [], "file_name string, piece string, line string"
            )
        ]
        for is_multipart, paths in _group_paths_by_layout(
            files, lambda file: file.source[1]
        ).items():
            lines = self.spark.read.text(paths)
            scans.append(
                lines.select(
                    _source_file_name(paths, is_multipart),
                    "_metadata.file_name",
                    "value",
                )
            )
        return reduce(DataFrame.union, scans)

    def read_misfits(self, file: FeedFile) -> DataFrame:
        """Return a row per record of a multiline file, with raw text if its cell count is wrong."""
        return self._read_csv(file.header, [file.source[0]], multiline=True).select(
            MALFORMED_COLUMN
        )

    def read_as_delivered(self, file: FeedFile, infer: bool = False) -> DataFrame:
        """Read one file with its original column names, as strings or with an inferred schema."""
        if not file.header:
            return self.spark.range(0).select()
        (path, _), header = file.source, file.header
        if infer:
            df = self._reader(header, file.multiline).csv(path, inferSchema=True)
        else:
            df = (
                self._read_csv(header, [path], file.multiline)
                .drop(MALFORMED_COLUMN)
                .toDF(*header)
            )
        for lines in self._control_lines([file] if df.columns else []):
            first_cell = F.col("cell").try_cast(df.schema[0].dataType)
            df = df.union(
                lines.select(first_cell, *[F.lit(None)] * (len(df.columns) - 1))
            )
        return df

    def _scan(
        self,
        files: Iterable[FeedFile],
        project: Callable[[Header, list[Column]], list[Column]],
        control_line_exprs: Sequence[str],
    ) -> DataFrame:
        scans, files = [], list(files)
        paths_by_layout = _group_paths_by_layout(
            files, lambda file: (file.header, file.source[1], file.multiline)
        )
        for (header, is_multipart, multiline), paths in paths_by_layout.items():
            df = self._read_csv(header, paths, multiline)
            cells = [F.col(name) for name in _places(header)]
            scans.append(
                df.select(
                    _source_file_name(paths, is_multipart), *project(header, cells)
                )
            )
        for lines in self._control_lines(files):
            scans.append(lines.selectExpr("file_name", *control_line_exprs))
        if not scans:
            return create_local_df(self.spark, [], "file_name string").select(
                "*", *project((), [])
            )
        return reduce(DataFrame.union, scans)

    def _control_lines(self, files: Iterable[FeedFile]) -> Iterator[DataFrame]:
        """Yield DataFrames of the control-character lines that the CSV reader skips as blank.

        Each line is a single ``cell``, returned with its ``file_name``, the ``name`` of the file's
        first header column, and the header's column count (``width``).
        """
        files = [
            f for f in files if self.control_lines and f.header and not f.multiline
        ]
        header_info = {
            file.name: {"name": file.header[0], "width": len(file.header)}
            for file in files
        }
        for is_multipart, paths in _group_paths_by_layout(
            files, lambda file: file.source[1]
        ).items():
            lines = self.spark.read.text(paths).filter(IS_CONTROL_LINE)
            lines = lines.select(
                _source_file_name(paths, is_multipart), "_metadata.file_path", "value"
            )
            headers_by_file = F.from_json(
                F.lit(json.dumps(header_info)), HEADERS_BY_FILE_TYPE
            )
            lines = lines.select("*", headers_by_file[F.col("file_name")].alias("head"))
            lines = lines.selectExpr(
                "file_name", "file_path", "value as cell", "head.*"
            )
            if all(_is_visible_header(file.header) for file in files):
                yield lines
            else:
                yield lines.exceptAll(
                    lines.filter("cell = name and width = 1").distinct()
                )

    def _reader(self, header: Header, multiline: bool) -> DataFrameReader:
        reader = self.spark.read.options(**CSV_DIALECT)
        if multiline:
            return reader.options(multiLine="true", lineSep="\n")
        # If Spark skips the header line as blank, it would treat the first record as the header.
        return reader.option("header", _is_visible_header(header))

    def _read_csv(self, header: Header, paths: list[str], multiline: bool) -> DataFrame:
        # Spark validates each part file's header, so reordered columns fail instead of silently
        # swapping values. This is not possible for names that are empty or differ only in case.
        can_validate_header = all(header) and len(
            {name.lower() for name in header}
        ) == len(header)
        names = header if can_validate_header else _places(header)
        schema = StructType([StructField(name, StringType()) for name in names])
        reader = self._reader(header, multiline).option(
            "enforceSchema", not can_validate_header
        )
        if not multiline:
            return reader.csv(paths, schema=schema).toDF(*_places(header))

        # Multiline mode keeps space-only lines; only raw text distinguishes them from quoted cells.
        corrupt_record_col = "_".join([MALFORMED_COLUMN, *names])
        df = reader.csv(
            paths,
            schema.add(corrupt_record_col, "string"),
            columnNameOfCorruptRecord=corrupt_record_col,
        )
        is_blank = (F.trim("cell_0") == "") & ~F.col(MALFORMED_COLUMN).rlike(
            VISIBLE_CHAR_PATTERN
        )
        return df.toDF(*_places(header), MALFORMED_COLUMN).filter(
            ~is_blank.eqNullSafe(True)
        )


def _places(header: Header) -> list[str]:
    return [f"cell_{index}" for index in range(len(header))]


def _is_visible_header(header: Header) -> bool:
    return header == ("",) or bool(re.search(VISIBLE_CHAR_PATTERN, ",".join(header)))


def _group_paths_by_layout(
    files: Iterable[FeedFile], layout_key: Callable[[FeedFile], object]
) -> dict:
    """Group paths by ``layout_key`` so each group can share a scan, skipping headerless files."""
    groups = defaultdict(list)
    for file in files:
        if file.header:
            groups[layout_key(file)].append(file.source[0])
    return groups


def _source_file_name(paths: Sequence[str], is_multipart: bool) -> Column:
    """Return a column with the name of each row's source feed file."""
    relative_path = F.substring_index(
        "_metadata.file_path", "/", -2 if is_multipart else -1
    )
    name = F.substring_index(relative_path, "/", 1)
    # Spark reports paths URI-encoded. Avoid the per-row decoding cost unless a name requires it.
    segments = (
        segment
        for path in paths
        for segment in path.split("/")[-2 if is_multipart else -1 :]
    )
    if not all(re.fullmatch(r"[\w.-]+", segment, re.ASCII) for segment in segments):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return name.alias("file_name")


def _record_columns(header: Header, cells: list[Column]) -> list[Column]:
    cells_by_name = dict(zip(header, cells))
    null_string = F.lit(None).cast("string")
    required_cols = [
        cells_by_name.pop(name, null_string).alias(name) for name in RECORD_COLUMNS
    ]
    extras = F.lit(None)
    if cells_by_name:
        cell_map = F.create_map(
            *(
                col
                for name in cells_by_name
                for col in (F.lit(name), cells_by_name[name])
            )
        )
        extras = F.map_filter(cell_map, lambda _, cell: cell.isNotNull())
    return [*required_cols, extras.cast("map<string,string>").alias(EXTRA_CELLS)]


def as_text_records(raw_df: DataFrame) -> DataFrame:
    """Convert any batch to the feed's read schema: required string columns plus extra cells."""
    positional_df = raw_df.toDF(
        *(f"cell_{index}" for index in range(len(raw_df.columns)))
    )
    cells = {name: positional_df[index] for index, name in enumerate(raw_df.columns)}
    batch_cols = [cells.pop(key).alias(key) for key in get_batch_keys(raw_df)]
    string_cols = [cell.cast("string") for cell in cells.values()]
    return positional_df.select(
        *batch_cols, *_record_columns(tuple(cells), string_cols)
    )


def describe_files(spark: SparkSession, files: Iterable[FeedFile]) -> DataFrame:
    """Return the name, batch date and missing required columns of each file."""
    return create_local_df(
        spark,
        [(file.name, file.day, file.missing_columns) for file in files],
        f"file_name string, {BATCH_DATE} date, missing_columns array<string>",
    )


def scan_daily_csv(
    spark: SparkSession, root: str, day: date, infer: bool = False
) -> DataFrame:
    """Read one day's file with its original columns. Raise ``MissingFileError`` if it is absent."""
    feed = Feed(spark, root)
    return feed.read_as_delivered(feed.daily_file(day), infer)


def scan_csv_history(
    spark: SparkSession, root: str, through: date | None = None
) -> DataFrame:
    """Read all daily files up to ``through`` as one typed DataFrame, without opening later ones."""
    feed = Feed(spark, root)
    return conform_types(feed.read_days(feed.daily_files(through)))
