"""File sinks: the dated CSV export of the enriched log and the JSON Lines export in arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from leadlens.functions.expressions import iso_text
from leadlens.schema import LOG_COLUMNS

# Quoted line breaks and compressed files keep a reader from splitting a file, so no file grows with the log.
RECORDS_PER_FILE = 250_000

EXPORT_COLUMNS = ["seq", "timestamp"] + LOG_COLUMNS[2:]
ENRICHED_SCHEMA = (
    "seq bigint, timestamp string, ip_address string, country string, request string, "
    "status_code int, marketing_source string, industry_sector string, satisfaction_rating int, "
    "converted_to_contract int, revenue bigint, webinar_registration int, whitepaper_download int, "
    "emp string, dept string"
)


def _with_timestamp_text(log: DataFrame) -> DataFrame:
    return log.withColumn("timestamp", iso_text("ts"))


def export_log_csv(enriched: DataFrame, out_dir: str, run_date: dt.date) -> str:
    """Write the whole enriched log as UTF-8 CSV with a header into ``<out_dir>/<YYYYMMDD>``.

    Event time is written as ISO text; nulls are empty fields; values with
    commas, quotes or line breaks are quoted. Returns the folder written.
    """
    folder = f"{out_dir.rstrip('/')}/{run_date:%Y%m%d}"
    write_csv(_with_timestamp_text(enriched).select(*EXPORT_COLUMNS, "emp", "dept"), folder)
    return folder


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV with a header from which nulls and empty texts come back as they were."""
    (
        rows.write.mode("errorifexists")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def export_log_json(log: DataFrame, out_dir: str, compression: str = "none") -> str:
    """Write the conformed log as JSON Lines ordered by ``seq`` within and across files.

    A range partitioning on ``seq`` followed by a sort within each partition
    gives ordered part files without funnelling the log through one task. The
    number of ranges is left to adaptive execution, which sizes them from the
    shuffled data, so files stay near the advisory partition size at any scale.
    ``compression`` is a codec of Spark's JSON writer, such as gzip.
    """
    in_order = log.select(*LOG_COLUMNS).repartitionByRange("seq").sortWithinPartitions("seq")
    (
        _with_timestamp_text(in_order).select(*EXPORT_COLUMNS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", compression)
        .option("ignoreNullFields", False)
        .json(out_dir)
    )
    return out_dir


def read_csv_export(spark, folder: str, schema: str = ENRICHED_SCHEMA) -> DataFrame:
    """Read a CSV export back with its declared column types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        # Empty fields are null under any value set here; one other than "" lets quoted empty texts stay texts.
        .option("nullValue", "\x00")
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def read_json_export(spark, folder: str) -> DataFrame:
    schema = (
        "seq bigint, timestamp string, ip_address string, country string, request string, "
        "status_code int, marketing_source string, industry_sector string, satisfaction_rating int, "
        "converted_to_contract int, revenue bigint, webinar_registration int, whitepaper_download int"
    )
    return spark.read.schema(schema).json(folder)
