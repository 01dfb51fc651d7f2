"""Detect record boundaries in parallel for CSV files with multiline quoted fields.

Starting at the first unconsumed line, a record is the shortest sequence of whole lines with valid
quoting. If none exists, the line becomes its own record, so an unmatched quote does not consume
the lines after it.

Files are read as lines of text, which makes them splittable. Each line is checked independently
for whether it leaves a quote open when starting a record, and whether it terminates an open record.
Only the few candidate boundary lines are sorted, and only multiline records are reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    first,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    replace,
    sequence,
    split,
    when,
)

from trialtide.functions.csv_text import closes_quote, opens_quote, stays_quoted
from trialtide.operators.joins import bloom_prefilter
from trialtide.operators.ranking import OrderedGroups, with_group_row_number
from trialtide.sources.scratch import materialize, release

_LINE_KEY = ["path", "line_no"]


def path_part(index: int) -> Column:
    """Extract a segment of the `path` column: -1 is the file name and -2 its parent directory."""
    return element_at(split("path", "/"), index)


def find_records(
    spark: SparkSession, paths: str | list[str], crlf: bool = False
) -> DataFrame:
    """Return each record's `path`, 1-based starting `line_no`, `n_lines` and raw `csv_text`.

    If a file's header ends in CRLF, every CRLF in it is normalized to LF, including inside quotes,
    so Windows and Unix files yield the same records. Set `crlf` to normalize all files, which is
    useful for mixed line endings. A byte order mark is ignored.
    """
    # Spark reports the path as a URI; escape plus signs so they are not decoded as spaces.
    raw_lines = materialize(
        spark.read.text(paths, lineSep="\n").selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS arrival",
            "value AS csv_text",
        )
    )
    lines = _add_line_numbers(raw_lines, crlf)
    spans = _find_multiline_records(lines)
    span_lines = materialize(
        spans.withColumn("line_no", explode(sequence("first", "line_no")))
    )
    candidates = materialize(
        bloom_prefilter(lines, span_lines, _LINE_KEY).join(
            span_lines, _LINE_KEY, "left"
        )
    )
    multiline_records = (
        candidates.dropna(subset="first")
        .groupBy("path", "first")
        .agg(
            count("*"), expr(r"listagg(csv_text, '\n') WITHIN GROUP (ORDER BY line_no)")
        )
    )
    single_line_columns = *_LINE_KEY, "1L AS n_lines", "csv_text"
    resolved = materialize(
        candidates.filter("first IS NULL")
        .selectExpr(*single_line_columns)
        .union(multiline_records)
    )
    release(candidates)
    return (
        bloom_prefilter(lines, span_lines, _LINE_KEY, "anti")
        .selectExpr(*single_line_columns)
        .union(resolved)
    )


def _add_line_numbers(raw_lines: DataFrame, crlf: bool) -> DataFrame:
    """Number each file's lines using per-block line counts, and strip Windows line endings.

    The window functions process only one row per block. If the header is multiline (its first line
    has an odd number of quotes), the line ending is detected from the file's last line instead.
    """
    text = col("csv_text")
    ends_with_cr = text.endswith("\r")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    block_stats = raw_lines.groupBy("path", "block").agg(
        count("*").alias("n"),
        F.max("arrival").alias("last"),
        min_by(when(n_quotes % 2 == 0, ends_with_cr), "arrival").alias("first_return"),
        max_by(ends_with_cr, "arrival").alias("last_return"),
    )
    running_window = Window.partitionBy("path").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    uses_crlf = coalesce(
        first("first_return").over(file_window), last("last_return").over(file_window)
    )
    offsets = block_stats.select(
        "path",
        "block",
        (F.sum("n").over(running_window) - col("last")).alias("shift"),
        (uses_crlf | lit(crlf)).alias("crlf"),
    )
    stripped = when(col("crlf") & ends_with_cr, left(text, length(text) - 1)).otherwise(
        text
    )
    with_offsets = raw_lines.join(broadcast(materialize(offsets)), ["path", "block"])
    return with_offsets.select(
        "path", expr("arrival + shift AS line_no"), stripped.alias("csv_text")
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the start line (`first`) and end line (`line_no`) of each multiline record."""
    text = col("csv_text")
    boundaries = lines.filter(~stays_quoted(text)).select(
        *_LINE_KEY, opens_quote(text).alias("opens"), closes_quote(text).alias("closes")
    )
    closes_record = expr("first IS NOT NULL AND closes")
    candidates = (
        OrderedGroups.of(materialize(boundaries), "path", ["line_no"])
        .previous(expr("if(opens, line_no, NULL)"), "first")
        .running_total((~closes_record).cast("int"), "chain")
        .frame()
        .filter(closes_record)
    )
    # A line cannot both end one record and start the next, so keep every other span in a chain.
    numbered = with_group_row_number(
        materialize(candidates), ["path", "chain"], ["line_no"], "place"
    )
    return numbered.filter("place % 2 = 1").select("path", "first", "line_no")


def scan_records(
    spark: SparkSession, paths: str | list[str], crlf: bool = False
) -> DataFrame:
    """Run `find_records` and add each record's `folder`, `file_name` and 1-based `record_no`."""
    records = with_group_row_number(
        find_records(spark, paths, crlf), "path", ["line_no"], "record_no"
    )
    return records.withColumns({"folder": path_part(-2), "file_name": path_part(-1)})
