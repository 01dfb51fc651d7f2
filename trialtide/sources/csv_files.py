"""Read and write the CSV dialect of statistics packages: header, NA for null and doubled quotes."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from trialtide.functions.csv_text import MISSING, field_value, split_record
from trialtide.functions.logic import as_column, fill_missing, first_match, is_true
from trialtide.functions.parsing import Parser, parsers_for
from trialtide.functions.text import as_text
from trialtide.operators.checks import require_no_violations
from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import top_per_group
from trialtide.sources.csv_records import find_records
from trialtide.sources.files import escape_glob, glob
from trialtide.sources.schemas import SchemaError
from trialtide.sources.scratch import materialize

PARSE_ERROR_SCHEMA = "path string, line_no bigint, status string, bad_columns array<string>, csv_text string"

ParseErrorHandler = Callable[[DataFrame], object]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, preserving whitespace and sort order."""
    formatted = df.select(*(as_text(field).alias(field.name) for field in df.schema))
    formatted.write.options(**_CSV_OPTIONS, emptyValue="", lineSep="\n").csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, preserving the text exactly."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
    return reader.schema(schema).csv(escape_glob(path))


def refuse_faults(faults: DataFrame) -> None:
    """Raise on any parse error. Readers use this unless given a quarantine handler."""
    require_no_violations(
        faults, "Some CSV records are malformed or hold unreadable values"
    )


class CsvRecords:
    """Records from `find_records`, with column names taken from each file's header."""

    def __init__(
        self, records: DataFrame, label_record: int = 1, header_records: int = 1
    ) -> None:
        self._records = records
        header_text = F.max(when(col("rank") == label_record, col("csv_text")))
        column_names = transform(
            split_record("labels"), lambda name: fill_missing(field_value(name), "")
        )
        self._headers = materialize(
            top_per_group(records, "path", ["line_no"], header_records)
            .groupBy("path")
            .agg(header_text.alias("labels"), F.max("line_no").alias("header_line"))
            .select(
                "path", "header_line", coalesce(column_names, array()).alias("names")
            )
        )

    def require(self, columns: Sequence[str]) -> None:
        """Raise `SchemaError` if any file's header is missing one of the given columns."""
        missing = array_except(lit(list(columns)), "names").alias("absent")
        if (
            violation := self._headers.select("path", missing)
            .filter("size(absent) > 0")
            .first()
        ):
            raise SchemaError(f"{violation.path} lacks the columns {violation.absent}")

    def parse(
        self, parsers: Mapping[str, Parser], on_errors: ParseErrorHandler
    ) -> DataFrame:
        """Return the `path`, `line_no` and typed `values` of each well-formed data record.

        Columns missing from a file are null. Invalid records are passed to `on_errors` with their
        raw text. 'malformed' records (bad quoting or field count) are dropped, while 'bad_value'
        records are kept with the unparseable values set to null.
        """
        indices = [array_position("names", name).cast("int") - 1 for name in parsers]
        return self._parse(parsers, indices, on_errors)

    def table(
        self, parsers: Mapping[str, Parser], on_errors: ParseErrorHandler
    ) -> DataFrame:
        """Parse all columns, leaving those without a parser as strings. File headers must match."""
        headers = [
            row.names for row in self._headers.select("names").distinct().take(2)
        ]
        if len(headers) != 1 or not headers[0]:
            raise SchemaError(
                f"The files must share one readable header, but have {headers}"
            )
        (column_names,) = headers
        indexed_parsers = {
            f"{i}: {name}": parsers.get(name, as_column)
            for i, name in enumerate(column_names, 1)
        }
        parsed = self._parse(
            indexed_parsers, [lit(i) for i in range(len(column_names))], on_errors
        )
        return parsed.select("values.*").toDF(*column_names)

    def _parse(
        self,
        parsers: Mapping[str, Parser],
        indices: Sequence[Column],
        on_errors: ParseErrorHandler,
    ) -> DataFrame:
        layouts = self._headers.select(
            "path",
            "header_line",
            size("names").alias("width"),
            array(*indices).alias("places"),
        )
        # explode evaluates its input once per row; a projection would be inlined at every use.
        selected_fields = transform("places", lambda i: field_value(get("fields", i)))
        tokenized = (
            lookup_join(self._records, layouts, "path", "inner")
            .filter("line_no > header_line")
            .withColumn("fields", explode(array(split_record("csv_text"))))
            .withColumn("texts", explode(array(selected_fields)))
        )
        raw_values = {name: get("texts", i) for i, name in enumerate(parsers)}
        values = struct(
            *(parse(raw_values[name]).alias(name) for name, parse in parsers.items())
        )
        bad_columns = (
            when(raw_value.isNotNull() & col("values")[name].isNull(), name)
            for name, raw_value in raw_values.items()
        )
        error_conditions = {
            "malformed": ~is_true(array_size("fields") == col("width")),
            "bad_value": size("bad_columns") > 0,
        }
        parsed = materialize(
            tokenized.withColumn("values", values)
            .withColumn("bad_columns", array_compact(array(*bad_columns)))
            .withColumn("status", first_match(error_conditions, "ok"))
            .selectExpr(
                "path",
                "line_no",
                "status",
                "if(status = 'bad_value', bad_columns, NULL) AS bad_columns",
                "if(status = 'ok', NULL, csv_text) AS csv_text",
                "values",
            )
        )
        on_errors(parsed.filter("status != 'ok'").drop("values"))
        return parsed.filter("status != 'malformed'").select(
            "path", "line_no", "values"
        )


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    on_errors: ParseErrorHandler = refuse_faults,
    crlf: bool = False,
) -> DataFrame:
    """Read CSV files with strict parsing and trimmed fields. Columns not in `types` stay strings.

    Files are splittable across tasks. See `CsvRecords.parse` for how invalid records are handled.
    """
    return CsvRecords(find_records(spark, path, crlf)).table(
        parsers_for(types or {}), on_errors
    )


def snapshot_pattern(name: str) -> str:
    """Return a regex matching a sheet's snapshot names, such as `2020-12-14_<name>`."""
    return rf"^20[0-9-]+_{re.escape(name)}"


def latest_snapshot_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a sheet's latest snapshot (a file or directory of part files), or None."""
    pattern = re.compile(snapshot_pattern(name))
    paths = glob(spark, folder, "20*")
    return max(
        (path for path in paths if pattern.match(path.rpartition("/")[2])), default=None
    )


def scan_latest_snapshot(
    spark: SparkSession,
    folder: str,
    name: str,
    types: Mapping[str, str] | None = None,
    on_errors: ParseErrorHandler = refuse_faults,
    crlf: bool = False,
) -> DataFrame:
    """Read a sheet's latest snapshot from `folder`."""
    path = latest_snapshot_path(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no dated copy of {name}")
    return scan_csv(spark, escape_glob(path), types, on_errors, crlf)
