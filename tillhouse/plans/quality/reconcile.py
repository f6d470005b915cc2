"""Row counts for load reconciliation: per table, per file and per month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.measures import row_count, total
from tillhouse.operators.frames import union_all
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.feeds import FEEDS, POS_SALES, SOURCE_FILE
from tillhouse.sources.tables import read_table

_MONTH_PARTITION_PATTERN = "year=([0-9]{4})/month=(0[1-9]|1[0-2])/"


class CountMismatch(Exception):
    """Raised when a loaded table's row count differs from its source's."""


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, with 0 for an empty table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), row_count())
        for name, df in tables.items()
    )


def reconcile_counts(
    sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return each target's row count by name. Raise `CountMismatch` if any differs from its source."""
    counts_df = (
        count_table_rows(sources)
        .toDF("name", "expected")
        .join(count_table_rows(targets).toDF("name", "loaded"), "name")
    )
    counts = counts_df.collect()
    mismatches = [
        f"{name}: {loaded} of {expected}"
        for name, expected, loaded in counts
        if loaded != expected
    ]
    if mismatches:
        raise CountMismatch(
            f"Loaded rows do not match their source. {'; '.join(sorted(mismatches))}"
        )
    return {name: loaded for name, _, loaded in counts}


def count_per_file(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(row_count())


def count_first_files(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the row counts of the first `limit` files in name order, numbered from 1."""
    file_counts = (
        count_per_file(raw_df).orderBy(F.asc_nulls_last("source_file")).limit(limit)
    )
    sorted_files = F.sort_array(
        F.collect_list(F.struct(F.isnull("source_file"), *file_counts.columns))
    )
    return (
        file_counts.agg(sorted_files.alias("files"))
        .select(F.posexplode("files"))
        .selectExpr("col.source_file", "pos + 1 AS file_no", "col.row_count")
    )


def count_per_month(df: DataFrame, date_column: str) -> DataFrame:
    """Count rows per month, labelling null dates `undated` and always including a `total` row."""
    monthly_counts = df.groupBy(month_start(date_column).alias("month")).agg(
        row_count()
    )
    labels = F.array(F.coalesce(month_label("month"), F.lit("undated")), F.lit("total"))
    labelled_df = monthly_counts.select(
        F.explode(labels).alias("month_label"), "row_count"
    )
    total_placeholder = df.sparkSession.sql("SELECT 'total' AS month_label")
    return (
        union_all([labelled_df, total_placeholder])
        .groupBy("month_label")
        .agg(total("row_count").alias("row_count"))
    )


def compare_partition_and_sale_months(sales: DataFrame) -> DataFrame:
    """Aggregate sales by the source file's partition month and the month of the sale date."""
    file_totals = sales.groupBy(
        "source_file", month_start("sale_date").alias("sold")
    ).agg(row_count(), F.sum("revenue_eur").alias("revenue_eur"))
    year, month = (
        F.nullif(
            F.regexp_extract("source_file", _MONTH_PARTITION_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    months_late = (
        (year.cast("int") - F.year("sold")) * 12 + month.cast("int") - F.month("sold")
    )
    return file_totals.groupBy(
        F.coalesce(F.concat(year, F.lit("_"), month), F.lit("unknown")).alias(
            "file_month"
        ),
        F.coalesce(month_label("sold"), F.lit("undated")).alias("sale_month"),
        months_late.alias("months_late"),
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        total("revenue_eur").cast("decimal(31,2)").alias("revenue_eur"),
    )


@job
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table. JSON tables count documents, not records."""
    return count_table_rows(
        {feed.table.upper(): read_table(spark, data_dir, feed.table) for feed in FEEDS}
    )


@job
def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales rows per source file, across all loads of that file."""
    return count_per_file(read_table(spark, data_dir, POS_SALES.table))


@job
def first_source_files(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Spot-check the sales load by counting the rows of the first `limit` files in name order."""
    return count_first_files(read_table(spark, data_dir, POS_SALES.table), limit)


@job
def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per calendar month, with a total to reconcile against the load counts."""
    return count_per_month(
        Staging.of_folder(spark, data_dir).sales("sale_date"), "sale_date"
    )


@job
def reconcile_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partition month with sale month to find late-arriving and mispartitioned sales."""
    staging = Staging.of_folder(spark, data_dir)
    return compare_partition_and_sale_months(
        staging.sales("sale_date", "revenue_eur", "source_file")
    )
