"""Read many CSV files at once, each with its own header, with every column as a string.

Data lines are never shuffled. A first pass extracts each file's header; that small table is then
joined to the lines, which are parsed once, in the task that read them. If a header ends in a
carriage return, the file has CRLF line endings and the trailing CR is stripped from every line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv import BACKSLASH_ESCAPES, DOUBLED_QUOTES, Dialect
from tillhouse.operators.frames import prevent_filter_pushdown, repeat_rows
from tillhouse.sources.landing import FILE_KEY_COLUMNS, LandingZone
from tillhouse.workspace import stash

OTHER_FIELDS = "_other_fields"
NULL_TOKENS = ("", "NULL")
REJECTION_COLUMNS = ("file_name", "line_text", "reason")


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan: `accepted` records with their `file_name`, and `rejected` lines."""

    accepted: DataFrame
    rejected: DataFrame


def find_headers(lines_df: DataFrame, landing: LandingZone) -> DataFrame:
    """Return `uri`, `file_name`, `header` and `is_first` for each part file in `lines_df`.

    Each input split is read sequentially by one task, so a part file's first line is the one with
    the lowest ID in the split that starts at byte 0.
    """
    first_lines_df = (
        lines_df.filter("split_start = 0")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("uri")
        .agg(F.min_by("line_text", "position").alias("first_line"))
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("part")
    return stash(
        landing.identify(prevent_filter_pushdown(first_lines_df)).select(
            "uri",
            "file_name",
            F.first("first_line").over(file_window).alias("header"),
            (F.row_number().over(file_window) == 1).alias("is_first"),
        )
    )


def scan_csv(
    lines_df: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> CsvScan:
    """Parse the files in `headers_df`, matching columns by name regardless of case and order.

    Inside quotes, a backslash escapes a quote or a backslash. Empty fields and missing columns are
    null. Unexpected columns are collected in `_other_fields`. Any column that the caller has added
    to `headers_df` is passed through to the file's accepted rows.
    """
    extra_columns = headers_df.drop("uri", "file_name", "header", "is_first").columns
    header_names = BACKSLASH_ESCAPES.split(_strip_carriage_return(F.col("header")))
    # Column names are ASCII, and `lower` would first spend seconds loading Unicode tables.
    lower_names = F.transform(
        "names", lambda n: F.translate(n, ascii_uppercase, ascii_lowercase)
    )
    positions = F.transform(
        F.lit([column.lower() for column in columns]),
        lambda column: (F.array_position(lower_names, column) - 1).cast("int"),
    )
    unmatched_fields = F.filter(
        F.transform(
            "names", lambda name, index: F.struct(name.alias("name"), index.alias("at"))
        ),
        lambda field: ~F.array_contains("positions", field["at"]),
    )
    layouts_df = (
        headers_df.withColumn("names", header_names)
        .withColumn("positions", positions)
        .withColumns({"width": F.array_size("names"), "others": unmatched_fields})
        .drop("names")
    )
    passthrough_columns = ["positions", "others", *extra_columns]
    records_df, rejected_df = _parse_lines(
        lines_df, layouts_df, BACKSLASH_ESCAPES, passthrough_columns
    )
    value_exprs = [
        f"nullif(get(fields, positions[{index}]), '') AS `{column}`"
        for index, column in enumerate(columns)
    ]
    other_fields_expr = (
        "IF(size(others) > 0, transform(others, other -> "
        f"named_struct('name', other.name, 'text', fields[other.at])), NULL) AS {OTHER_FIELDS}"
    )
    return CsvScan(
        records_df.selectExpr(
            "file_name", *value_exprs, other_fields_expr, *extra_columns
        ),
        rejected_df,
    )


def scan_csv_null_tokens(
    lines_df: DataFrame,
    headers_df: DataFrame,
    columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvScan:
    """Parse the files in `headers_df`, matching columns by position and ignoring header names.

    Inside quotes, a quote is escaped by doubling it. Fields equal to one of `null_tokens` are null.
    """
    layouts_df = headers_df.withColumn("width", F.lit(len(columns)))
    records_df, rejected_df = _parse_lines(lines_df, layouts_df, DOUBLED_QUOTES, [])
    fields = {column: F.col("fields")[index] for index, column in enumerate(columns)}
    value_exprs = (
        F.when(~field.isin(*null_tokens), field).alias(name)
        for name, field in fields.items()
    )
    return CsvScan(records_df.select("file_name", *value_exprs), rejected_df)


def _parse_lines(
    lines_df: DataFrame,
    layouts_df: DataFrame,
    dialect: Dialect,
    passthrough_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed `fields` of each well-formed data line, and the malformed lines.

    Lines have no ID that is stable across scans, so the header is identified by its text. Data
    lines identical to the header are still records, so they are counted and added back.
    """
    line_text = F.col("line_text")
    expected_field_count = F.col("width")
    joined_df = prevent_filter_pushdown(
        lines_df.join(layouts_df, "uri").select(
            "file_name",
            _strip_carriage_return(line_text).alias("line_text"),
            "width",
            (F.col("is_first") & (line_text == F.col("header"))).alias("like_header"),
            *passthrough_columns,
        )
    ).filter(line_text != "")

    # Only header duplicates must be grouped together. Salt identical malformed lines to avoid skew.
    salt = F.when(~F.col("like_header"), F.spark_partition_id())
    repeat_count = F.count("*") - F.col("like_header").cast("int")
    field_count = dialect.count_fields(line_text)
    reason = F.when(field_count.isNull(), "unclosed quote").otherwise(
        "wrong field count"
    )
    is_well_formed = (field_count == expected_field_count).eqNullSafe(True)
    line_counts_df = (
        joined_df.filter(F.col("like_header") | ~is_well_formed)
        .withColumn("salt", salt)
        .groupBy(*joined_df.columns, "salt")
        .agg(repeat_count.alias("copies"))
        .select(
            *joined_df.columns,
            "copies",
            F.when(~is_well_formed, reason).alias("reason"),
        )
    )
    flagged_df = stash(repeat_rows(line_counts_df, "copies"))
    header_duplicates_df = flagged_df.filter("reason IS NULL").drop("reason")
    candidates_df = joined_df.filter("NOT like_header").unionByName(
        header_duplicates_df
    )
    parsed_df = candidates_df.select(
        "file_name",
        "width",
        dialect.split(line_text).alias("fields"),
        *passthrough_columns,
    )
    records_df = prevent_filter_pushdown(parsed_df).filter(
        F.array_size("fields") == expected_field_count
    )
    return records_df, flagged_df.filter("reason IS NOT NULL").select(
        *REJECTION_COLUMNS
    )


def _strip_carriage_return(line: Column) -> Column:
    has_carriage_return = F.col("header").endswith("\r") & line.endswith("\r")
    return F.when(has_carriage_return, F.left(line, F.length(line) - 1)).otherwise(line)
