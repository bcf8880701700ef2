"""Load line-level CSV account extracts into typed tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    get,
    lit,
    size,
    transform,
    upper,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions import csv_text
from riskloom.functions.labels import first_match, translate
from riskloom.operators.skew import lookup_join
from riskloom.session import run_concurrently
from riskloom.sources.schemas import ACCOUNT_TABLES, RUN, SCHEMAS
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import AppendOnlyTable
from riskloom.sources.tables import InputTables

_SOURCE_LINE_KEY = ["file_id", "line_no"]
_COLUMN_TYPES = {
    name: data_type
    for table in ACCOUNT_TABLES
    for name, data_type in SCHEMAS[table].items()
}
_OUTPUT_COLUMNS = """
    table_name status account_id run_timestamp date_of_portfolio customer_id account_balance market_value
    interest_rate credit_score date_of_origination geographic_region currency full_name
""".split()


def normalize_header(column: str) -> str:
    """Normalize a column name so that header matching ignores case and underscores."""
    return column.replace("_", "").upper()


def lookup_names_by_table(names_by_table: Mapping[str, Sequence[str]]) -> Column:
    """Return the array of names for each row's ``table_name``, or an empty array for an unknown table."""
    arrays = {
        table: lit(list(names)).cast("array<string>")
        for table, names in names_by_table.items()
    }
    return translate(col("table_name"), arrays, array())


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, with the normalized field ``names`` from its header line."""
    fields = csv_text.split_fields(col("line_text"))
    names = transform(
        fields,
        lambda name: upper(
            F.translate(coalesce(csv_text.unquote(name), lit("")), "_", "")
        ),
    )
    return lines_df.filter(col("line_no") == 1).select(
        "file_id", "table_name", names.alias("names")
    )


def split_lines(
    lines_df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Split each data line into the string columns requested for its table and add an ``is_well_formed`` flag.

    Column positions are resolved once per file, and a file's lines may span any number of tasks. The layouts are
    materialized first so that their actual size is known, which avoids shuffling the lines unless the number of
    files is very large.
    """
    all_columns = list(
        dict.fromkeys(name for names in columns_by_table.values() for name in names)
    )
    table_headers = lookup_names_by_table(
        {
            table: [normalize_header(name) for name in names]
            for table, names in columns_by_table.items()
        }
    )
    positions = transform(
        lit([normalize_header(name) for name in all_columns]),
        lambda name: when(
            array_contains(table_headers, name),
            array_position("names", name).cast("int") - 1,
        ),
    )
    layouts_df = read_headers(lines_df).select(
        "file_id", size("names").alias("width"), positions.alias("positions")
    )
    data_df = lookup_join(
        lines_df.filter(col("line_no") > 1),
        materialize(layouts_df),
        ["file_id"],
        extra_bytes=5 * len(all_columns),
    )

    fields = col("fields")
    is_well_formed = csv_text.is_fully_split(col("line_text"), fields) & (
        size(fields) == col("width")
    )
    validated_df = data_df.withColumn(
        "fields", csv_text.split_fields(col("line_text"))
    ).withColumn("is_well_formed", is_well_formed)
    raw_values = transform(
        transform("positions", lambda position: get(fields, position)), csv_text.unquote
    )
    return validated_df.withColumn(
        "texts", when(col("is_well_formed"), raw_values)
    ).selectExpr(
        *lines_df.columns,
        "is_well_formed",
        *[f"texts[{i}] AS `{name}`" for i, name in enumerate(all_columns)],
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed values and a ``status`` of 'loaded', 'no_key' or 'malformed'."""
    raw_df = split_lines(
        lines_df, {table: list(SCHEMAS[table]) for table in ACCOUNT_TABLES}
    )
    status = first_match(
        [
            (~col("is_well_formed"), "malformed"),
            (col("account_id").isNull() | col(RUN).isNull(), "no_key"),
        ],
        "loaded",
    )
    typed_df = raw_df.withColumns(
        {
            name: csv_text.cast_or_null(col(name), data_type)
            for name, data_type in _COLUMN_TYPES.items()
        }
    )
    return typed_df.withColumn("status", status).drop("is_well_formed")


def load_extracts(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to the four account tables and the rest to ``quarantine``. Return all parsed lines.

    ``header_report`` lists each file's unknown and missing columns. Writes are idempotent: each output skips
    files it already contains, so the job can be restarted at any point.
    """
    spark = lines_df.sparkSession
    is_loaded = col("status") == "loaded"
    parsed_df = materialize(
        parse_lines(lines_df).withColumn(
            "line_text", when(~is_loaded, col("line_text"))
        )
    )

    expected_headers = lookup_names_by_table(
        {
            table: [normalize_header(name) for name in SCHEMAS[table]]
            for table in ACCOUNT_TABLES
        }
    )
    outputs = {
        table: parsed_df.filter(is_loaded & (col("table_name") == table)).select(
            *SCHEMAS[table], *_SOURCE_LINE_KEY
        )
        for table in ACCOUNT_TABLES
    }
    outputs["quarantine"] = parsed_df.filter(~is_loaded).select(
        *_SOURCE_LINE_KEY, "line_text", col("status").alias("reason")
    )
    outputs["header_report"] = read_headers(lines_df).select(
        "file_id",
        "table_name",
        array_except("names", expected_headers).alias("unknown_columns"),
        array_except(expected_headers, "names").alias("missing_columns"),
    )
    append_jobs = [
        partial(
            AppendOnlyTable(spark, f"{output_dir}/{name}", df.schema).append_new,
            df,
            ["file_id"],
        )
        for name, df in outputs.items()
    ]
    run_concurrently(spark, append_jobs)
    return parsed_df


def extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the approved CSV extracts, and return each line's status and main values."""
    lines_df = InputTables(spark, data_dir).read("baseline_lines")
    return load_extracts(
        lines_df, output_dir or create_scratch_dir(spark, "loaded")
    ).select(*_SOURCE_LINE_KEY, *_OUTPUT_COLUMNS)
