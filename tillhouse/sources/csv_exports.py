"""Read and write invoice lines as CSV files.

Spark's CSV reader applies one column order to all files in a folder, but each export has its own
header. Exports are therefore read as splittable text, and each line is parsed against the header
of its file.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    parse_decimal_number,
    parse_whole_number,
    normalize_timestamp,
)
from tillhouse.operators.grouping import compute_block_offsets
from tillhouse.schema import DATA_COLUMNS, FIELDS, RAW_DATA_SCHEMA, UNPARSEABLE_COLUMN
from tillhouse.session import resolve_hadoop_path, materialize

# Values treated as null in an export, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

RECORDS_SCHEMA = (
    f"file_name STRING, record_no BIGINT, {RAW_DATA_SCHEMA},"
    f" status STRING, {UNPARSEABLE_COLUMN} STRUCT<quantity STRING, unit_price STRING, customer_id STRING>,"
    " line_text STRING"
)
LINES_PER_FILE = 1_000_000

_TEXT_SCHEMA = "value STRING"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_NUMBER_PARSERS = {"BIGINT": parse_whole_number, "DOUBLE": parse_decimal_number}

_VERBATIM_OPTIONS = {
    "escape": '"',
    # If unset, this defaults to NUL, and the reader would drop that character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FLAT_CSV_OPTIONS = _VERBATIM_OPTIONS | {"header": "true", "lineSep": "\n"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Parsing options for exports that deviate from the default CSV format.

    ``multi_line`` allows line breaks in quoted fields. Files are then not splittable, and invalid
    quoting is parsed leniently instead of being reported. ``lenient_quotes`` treats a quote as a
    literal character unless it starts the field. ``date_formats`` lists additional Spark datetime
    patterns to accept.
    """

    multi_line: bool = False
    lenient_quotes: bool = False
    null_markers: Sequence[str] = NULL_MARKERS
    date_formats: Sequence[str] = ()

    @property
    def field_pattern(self) -> str:
        return _QUOTED_FIELD_PATTERN + (
            r'|(?!")[^,]*+' if self.lenient_quotes else r'|[^",]*+'
        )


def scan_exports(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Read the raw text of each record in a folder's files, as input for ``Exports``."""
    warn_of_hidden_files(spark, folder)
    lines = _with_file_metadata(spark.read.schema(_TEXT_SCHEMA).text(str(folder)))
    if not multi_line:
        return lines
    # Read twice as many columns as the widest header so that extra fields can be detected.
    headers = (
        _number_non_blank_lines(lines.filter(F.col("block") == 0))
        .groupBy("path")
        .agg(_first_line())
    )
    (n_commas,) = (
        headers.agg(F.max(F.regexp_count("first_line", F.lit(",")))).fillna(0).first()
    )
    schema = ", ".join(f"field_{i} STRING" for i in range(2 * n_commas + 2))
    fields_df = spark.read.options(**_VERBATIM_OPTIONS).csv(
        str(folder), schema, multiLine=True
    )
    padded_line = F.to_csv(F.struct(*fields_df.columns), _VERBATIM_OPTIONS)
    return _with_file_metadata(
        fields_df.withColumn("value", F.rtrim(padded_line, F.lit(",")))
    )


def stream_exports(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream new files in the ``scan_exports`` schema, passing ``options`` to the file source."""
    return _with_file_metadata(
        spark.readStream.schema(_TEXT_SCHEMA).options(**options).text(str(folder))
    )


def warn_of_hidden_files(spark: SparkSession, folder: str) -> None:
    """Warn about each CSV file that Spark skips because its name starts with ``_`` or ``.``."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/[_.]*.[cC][sS][vV]")
    for status in fs.globStatus(pattern) or []:
        log.warning(
            "%s is hidden by its name and is not read", status.getPath().toString()
        )


class Exports:
    """Parser for export files from ``scan_exports`` or one micro-batch of ``stream_exports``.

    Lines are numbered and materialized eagerly. Two scans of the same files may produce different
    splits, so the numbers are assigned only once.
    """

    def __init__(
        self,
        text: DataFrame,
        dialect: Dialect = Dialect(),
        spark: SparkSession | None = None,
    ):
        self._dialect = dialect
        self._lines = materialize(_number_non_blank_lines(text), "export-text", spark)
        self._splits = materialize(_splits(self._lines, dialect), "export-splits")

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, dialect: Dialect = Dialect()
    ) -> "Exports":
        """Read exports from a folder or a single file."""
        return cls(scan_exports(spark, folder, dialect.multi_line), dialect)

    def files(self) -> DataFrame:
        """Return the ``file_name`` of each file that has at least a header."""
        return self._splits.select("file_name").distinct()

    def incomplete_files(self) -> DataFrame:
        """Return the files whose header is missing a data column. Such columns are read as null."""
        min_position = F.least(*[f"position_of.{name}" for name in DATA_COLUMNS])
        return self._splits.filter(min_position < 0).select("file_name").distinct()

    def records(self) -> DataFrame:
        """Parse each non-blank data line into a typed row. ``record_no`` starts at 1 in each file.

        ``status`` is ``malformed`` for extra fields or invalid quoting (all values are null),
        ``bad_number`` if a number fails to parse (it is null, with its text in ``unreadable``),
        and ``ok`` otherwise. ``line_text`` holds the raw line for records that are not ``ok``.
        """
        line = F.col("line_text")
        dialect = self._dialect
        field_pattern = self._dialect.field_pattern
        has_invalid_quoting = line.contains('"') & ~line.rlike(
            rf"\A(?:{field_pattern})(?:,(?:{field_pattern}))*+\z"
        )
        tokenized_df = (
            self._lines.join(self._splits, ["path", "block"])
            .withColumn("record_no", F.col("serial") + F.col("offset") - 1)
            .filter(F.col("record_no") > 0)
            .withColumn("fields", _split_fields(line, dialect))
            .withColumn(
                "malformed", has_invalid_quoting | (F.size("fields") > F.col("width"))
            )
        )
        fields_df = tokenized_df.withColumns(
            {name: _field_value(name, dialect) for name in DATA_COLUMNS}
        )

        parsed_numbers = {
            name: _NUMBER_PARSERS[field.raw_type](F.col(name))
            for name, field in FIELDS.items()
            if field.raw_type in _NUMBER_PARSERS
        }
        unparseable = [
            F.when(number.isNull(), F.col(c)).alias(c)
            for c, number in parsed_numbers.items()
        ]
        date = normalize_timestamp(F.col("invoice_date"), dialect.date_formats)
        typed_df = fields_df.withColumns(
            parsed_numbers
            | {UNPARSEABLE_COLUMN: F.struct(*unparseable), "invoice_date": date}
        )
        status = (
            F.when(F.col("malformed"), "malformed")
            .when(
                F.coalesce(
                    *[f"{UNPARSEABLE_COLUMN}.{c}" for c in parsed_numbers]
                ).isNotNull(),
                "bad_number",
            )
            .otherwise("ok")
        )
        return typed_df.withColumn("status", status).select(
            "file_name",
            "record_no",
            *DATA_COLUMNS,
            "status",
            UNPARSEABLE_COLUMN,
            F.when(F.col("status") != "ok", line).alias("line_text"),
        )


def is_blank() -> Column:
    """Check whether ``line_text`` is empty or contains only spaces and tabs."""
    return F.col("line_text").rlike(r"\A[ \t]*\z")


def write_flat_lines(lines: DataFrame, folder: str) -> None:
    """Write stored invoice lines to a new folder, as CSV files with the exports' header names."""
    string_columns = [
        F.col(name).cast("STRING").alias(field.header) for name, field in FIELDS.items()
    ]
    writer = lines.select(*string_columns).write.options(
        **_FLAT_CSV_OPTIONS, quoteAll=True
    )
    writer.option("maxRecordsPerFile", LINES_PER_FILE).csv(str(folder))


def read_flat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_flat_lines`` back losslessly, with the stored types.

    Stored strings are never null and may contain line breaks, so ``NA`` is read as a literal
    string, and each file (at most ``LINES_PER_FILE`` records) is read by a single task.
    """
    schema = ", ".join(
        f"{field.header} {field.stored_type}" for field in FIELDS.values()
    )
    reader = spark.read.schema(schema).options(
        **_FLAT_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(str(folder), enforceSchema=False).toDF(*DATA_COLUMNS).fillna("")


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def _number_non_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank()).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _first_line() -> Column:
    return F.min_by("line_text", "serial").alias("first_line")


def _splits(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each file split's row offset, header width and header column positions."""
    file_window = Window.partitionBy("path").orderBy("block")
    splits = (
        compute_block_offsets(lines, ["path"], _first_line())
        .withColumn("header", F.first("first_line").over(file_window))
        .withColumn("header", _split_fields(F.col("header"), dialect))
    )
    positions = [
        (F.array_position("header", field.header) - 1).cast("INT").alias(name)
        for name, field in FIELDS.items()
    ]
    encoded_name = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return splits.select(
        F.url_decode(encoded_name).alias("file_name"),
        "path",
        "block",
        "offset",
        F.size("header").alias("width"),
        F.struct(*positions).alias("position_of"),
    )


def _split_fields(line: Column, dialect: Dialect) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({dialect.field_pattern}),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _field_value(name: str, dialect: Dialect) -> Column:
    field = F.get("fields", F.col(f"position_of.{name}"))
    return F.when(~F.col("malformed") & ~field.isin(list(dialect.null_markers)), field)
