"""Parse exports of the form that searchers use to log their searches.

An export starts with three header records: question codes, column labels and tool metadata. The
schema drifts between exports: column count, order and spelling all vary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    explode,
    expr,
    get,
)

from trialtide.functions.csv_text import (
    field_value,
    header_names,
    suffix_duplicate_names,
    split_record,
)
from trialtide.functions.parsing import (
    inferred_type,
    parse_boolean,
    parse_decimal,
    parse_timestamp,
)
from trialtide.operators.joins import lookup_join
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

LABEL_RECORD = 2
HEADER_RECORDS = 3

_TEXT_COLUMNS = ("response_id", "searcher", "trial_id", "results_found")
_TYPED_COLUMNS = {
    "start_date": parse_timestamp,
    "end_date": parse_timestamp,
    "progress": parse_decimal,
    "finished": parse_boolean,
}


class SearchForm:
    """Parser for any number of exports, given as rows of `file_name, record_no, csv_text`.

    Each file's column layout is a single row joined to its records, so a large file can still be
    parsed in parallel.
    """

    def __init__(self, records: DataFrame) -> None:
        self._bodies = records.filter(col("record_no") > HEADER_RECORDS)
        # Materialize so the optimizer does not inline name cleaning into per-record filters.
        self._layouts = materialize(
            records.filter(col("record_no") == LABEL_RECORD)
            .select("file_name", header_names(split_record("csv_text")).alias("names"))
            .withColumn("names", suffix_duplicate_names("names"))
            .withColumn("width", array_size("names"))
        )

    def _split(self, layouts: DataFrame, how: str) -> DataFrame:
        # A generator is evaluated once per row; a projection would be inlined into later filters.
        fields = explode(array(split_record("csv_text")))
        records = lookup_join(self._bodies, layouts.drop("names"), "file_name", how)
        return records.withColumn("fields", fields)

    def _kept(self, layouts: DataFrame) -> DataFrame:
        return self._split(layouts, "inner").filter("array_size(fields) = width")

    def rejected(self) -> DataFrame:
        """Return unparseable records with their raw text and rejection `reason`."""
        reason = expr("""CASE WHEN width IS NULL THEN 'no_usable_header'
                    WHEN fields IS NULL THEN 'broken_quoting'
                    WHEN array_size(fields) != width THEN 'wrong_field_count' END""")
        records = self._split(self._layouts, "left").withColumn("reason", reason)
        return records.dropna(subset="reason").select(*self._bodies.columns, "reason")

    def responses(self, keep: Sequence[str] = ("record_no",)) -> DataFrame:
        """Return one typed row per valid response. Columns missing from a file are null."""
        columns = [*_TEXT_COLUMNS, *_TYPED_COLUMNS]
        positions = array(
            *(array_position("names", name).cast("int") - 1 for name in columns)
        )
        values = (
            field_value(get("fields", col("places")[index])).alias(name)
            for index, name in enumerate(columns)
        )
        return (
            self._kept(self._layouts.withColumn("places", positions))
            .select("file_name", *keep, *values)
            .withColumns({name: parse(name) for name, parse in _TYPED_COLUMNS.items()})
        )

    def schema(self) -> DataFrame:
        """Return each file's cleaned column names and the types inferred from all their values."""
        columns = self._layouts.selectExpr(
            "file_name", "posexplode(names) AS (place, column_name)"
        )
        types = (
            self._kept(self._layouts)
            .selectExpr("file_name", "posexplode(fields) AS (place, field)")
            .withColumn("value", field_value("field"))
            .groupBy("file_name", "place")
            .agg(
                inferred_type("value").alias("inferred_type"),
                count("value").alias("n_values"),
            )
        )
        return columns.join(types, ["file_name", "place"], "left").selectExpr(
            "file_name",
            "place + 1 AS position",
            "column_name",
            "coalesce(inferred_type, 'boolean') AS inferred_type",
            "coalesce(n_values, 0) AS n_values",
        )


def read_survey_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all search form exports as one typed table, quarantining unparseable records."""
    form = SearchForm(RawTables(spark, data_dir).read("survey_csv_records"))
    Store(spark, out_dir).quarantine("search_responses", form.rejected())
    return form.responses()


def infer_survey_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of every column in each search form export."""
    return SearchForm(RawTables(spark, data_dir).read("survey_csv_records")).schema()
