"""Exports for partners: master data and monthly sales as CSV, competitor quotes as JSON.

A CSV export is a folder of part files that preserve row order when read in file name order. Each
job reads its export back and returns it, so callers can verify that the round trip is lossless.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.dates import month_label
from tillhouse.operators.frames import drop_private_columns, not_null, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import (
    get_max_group_size,
    add_row_numbers,
    add_row_numbers_presorted,
    range_partition,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.feeds import MASTER_FEEDS, Feed
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import write_part_files
from tillhouse.sources.tables import read_table
from tillhouse.workspace import (
    resolve_job_folder,
    run_concurrently,
    stash,
    create_temp_folder,
)

RECORDS_PER_LINE = 1000

# Standard CSV with doubled quotes. Disable Spark's default whitespace trimming on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_SUFFIX = "]}"
# Upper bound on the document count: one per month, with four-digit years.
_MAX_MONTHS = 9999 * 12


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the CSV export at `path`. Every part file starts with the header."""
    df.write.save(
        Location(df.sparkSession, path).claim(),
        "csv",
        "overwrite",
        partition_by,
        partitionOverwriteMode="static",
        maxRecordsPerFile=0,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export losslessly: unquoted empty fields are null, quoted ones are empty strings."""
    # Spark only distinguishes the two if `nullValue` is not the empty string.
    return spark.read.load(
        path, "csv", schema, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )


def sparsify_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with non-zero `units_sold`, so that a missing row means no sale."""
    return sales.filter("units_sold <> 0")


def export_monthly_csv(
    df: DataFrame, date_column: str, order_by: Sequence[str], prefix: str, path: str
) -> DataFrame:
    """Write one CSV export per month, sorted by `date_column` and then `order_by`, with nulls last.

    Returns the exports as read back, with `export_name` and each row's position as `row_no`. Range
    partitioning spreads a large month across multiple tasks.
    """
    sort_keys = [F.asc_nulls_last(name) for name in (date_column, *order_by)]
    partitioned_df = range_partition(not_null(df, date_column), sort_keys)
    export_df = partitioned_df.withColumn(
        "export_name", _export_name(prefix, date_column)
    )
    write_csv(
        export_df.sortWithinPartitions("export_name", *sort_keys), path, "export_name"
    )
    written_df = read_csv(df.sparkSession, path, export_df.schema)
    return _number_rows_in_file_order(written_df).select(
        "export_name", "row_no", *df.columns
    )


def nest_records(
    numbered_records: DataFrame, fields: Sequence[str], source: str
) -> DataFrame:
    """Serialize records into one JSON document per `export_name`, as `line_no` and `line_text` rows.

    Each line holds up to `RECORDS_PER_LINE` records, so a whole document is never held in memory.
    The first line also opens the document and the last one closes it.
    """
    line_no = F.floor((F.col("row_no") - 1) / RECORDS_PER_LINE) + 1
    lines = numbered_records.groupBy("export_name", line_no.alias("line_no")).agg(
        F.sort_array(
            F.collect_list(F.struct("row_no", F.struct(*fields).alias("record")))
        )
        .getField("record")
        .alias("records"),
        F.max(F.col("row_no") == F.col("group_rows")).alias("is_last"),
    )
    json_prefix = f'{{"source":{json.dumps(source)},"records":[\n'
    line_text = F.concat(
        F.when(F.col("line_no") == 1, json_prefix).otherwise(","),
        F.btrim(F.to_json("records", {"ignoreNullFields": "false"}), F.lit("[]")),
        F.when(F.col("is_last"), f"\n{_JSON_SUFFIX}").otherwise(""),
    )
    return lines.select("export_name", "line_no", line_text.alias("line_text"))


def export_json_feed(
    records: DataFrame, order_by: Sequence[str], source: str, path: str
) -> None:
    """Overwrite `path` with one single-file `{source, records}` JSON document per `export_name`.

    Records are sorted and serialized in parallel. One task per document then only has to stream
    the serialized lines to its file.
    """
    document_key = ["export_name"]
    max_group_size = get_max_group_size(records, document_key)
    numbered_records = add_row_numbers(
        records,
        document_key,
        [F.asc_nulls_last(name) for name in order_by],
        max_group_size,
    )
    lines = nest_records(numbered_records, records.drop(*document_key).columns, source)
    target = Location(records.sparkSession, path).claim()
    write_part_files(
        lines.withColumn("part", F.lit(0)), document_key, 0, target, "static"
    )


def read_json_feed(
    spark: SparkSession, path: str, record_schema: StructType
) -> DataFrame:
    """Read JSON exports line by line, returning each record with `record_no` and `feed_source`."""
    lines = spark.read.text(path, lineSep="\n")
    if "export_name" not in lines.columns:
        lines = lines.withColumn("export_name", F.lit(None).cast("string"))
    line_text = F.col("value")
    is_header = line_text.endswith("[")
    source = F.get_json_object(F.concat(line_text, F.lit(_JSON_SUFFIX)), "$.source")
    sources = lines.filter(is_header).select("export_name", source.alias("feed_source"))
    numbered_lines = _number_rows_in_file_order(
        lines.filter(~is_header & (line_text != _JSON_SUFFIX))
    )
    json_array = F.concat(F.lit("["), F.ltrim(line_text, F.lit(",")), F.lit("]"))
    record_no = (F.col("row_no") - 1) * RECORDS_PER_LINE + F.col("pos") + 1
    return (
        join_dimension(
            numbered_lines, sources, "export_name", dimension_rows=_MAX_MONTHS
        )
        .select("*", F.posexplode(F.from_json(json_array, ArrayType(record_schema))))
        .select("export_name", record_no.alias("record_no"), "feed_source", "col.*")
    )


def _export_name(prefix: str, date_column: str) -> Column:
    return F.concat(F.lit(f"{prefix}_"), month_label(date_column))


def _number_rows_in_file_order(df: DataFrame) -> DataFrame:
    task_id = F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    )
    split_key = F.struct(
        task_id.cast("int").alias("task"), "_metadata.file_block_start"
    )
    return add_row_numbers_presorted(df, ["export_name"], split_key)


@job
def export_master_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four raw master tables as CSV, without their private lineage columns.

    Empty strings are returned as null, consistent with the landing zone readers.
    """
    output = output or create_temp_folder(spark, "export")

    def export_feed(feed: Feed) -> DataFrame:
        df = drop_private_columns(read_table(spark, data_dir, feed.table))
        path = f"{output}/master/{feed.name}.csv"
        write_csv(df, path)
        written_df = read_csv(spark, path, df.schema).replace("", None)
        return written_df.select(F.lit(feed.name).alias("feed"), "*")

    return union_all(
        run_concurrently(spark, [partial(export_feed, feed) for feed in MASTER_FEEDS])
    )


@job
def export_monthly_sales_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export sales with non-zero units as sorted CSV, one export per calendar month."""
    sales = Staging.of_folder(spark, data_dir).sales(
        "sale_date",
        "store_id",
        "product_id",
        "units_sold",
        "unit_price_eur",
        "is_promo",
    )
    export_df = sparsify_sales(sales).selectExpr(
        "sale_date",
        "store_id",
        "product_id",
        "units_sold",
        "unit_price_eur AS unit_price",
        "int(is_promo) AS promo_flag",
    )
    path = resolve_job_folder(spark, output, "sales")
    return export_monthly_csv(
        export_df, "sale_date", export_df.columns[1:], "pos_sales", path
    )


@job
def export_competitor_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export competitor quotes with a non-null `observed_at` as one sorted JSON document per month."""
    quotes = Staging.of_folder(spark, data_dir).quotes(
        "competitor_name", "ean", "competitor_price_eur", "observed_at"
    )
    # The quotes are counted and then sorted, so materialize them to parse the source JSON only once.
    dated_quotes = stash(not_null(quotes, "observed_at"))
    records = dated_quotes.toDF("competitor", "ean", "price", "observed_at")
    path = resolve_job_folder(spark, output, "competitor")
    export_json_feed(
        records.withColumn(
            "export_name", _export_name("competitor_prices", "observed_at")
        ),
        ["competitor", "observed_at", "ean", "price"],
        "export",
        path,
    )
    return read_json_feed(spark, path, records.schema)
