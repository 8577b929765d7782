"""Reading the input tables, and the written conformed log that every report reads.

The tables live as ``<name>.parquet`` in one folder. The conformed log is
written as Parquet partitioned by event month and sorted by event time inside
each file, and then read back: reports reuse the de-duplicated rows instead of
repeating the shuffle, date ranges prune whole months and skip row groups by
their ``ts`` statistics, and the written table cuts the lineage so a lost
executor never replays the raw scan. Later sessions find the written table
again and add only what new source files bring.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.expressions import month_of
from leadlens.operators.conform import typed_deliveries
from leadlens.schema import (
    CHANNEL_SPEND,
    CONFORMED_SCHEMA,
    FEED_BATCHES,
    FEED_SCHEMA,
    IP_PREFIXES,
    LEAD_OWNERS,
    MONTH_PARTITION,
    RAW_LOG_SCHEMA,
    RECEIVED_FIELDS,
    REQUEST_LOG,
    SERVICE_PRICES,
    VISIT_LOG,
)
from leadlens.sources.storage import file_states, path_exists, stream_dir

DIMENSION_SCHEMAS = {
    SERVICE_PRICES: "request string, price bigint, display_name string",
    CHANNEL_SPEND: "marketing_source string, spend bigint",
    IP_PREFIXES: "prefix string, country string",
    LEAD_OWNERS: "slot int, emp string, dept string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table by name, under its declared schema when it has one."""
    reader = spark.read
    if name in (REQUEST_LOG, VISIT_LOG):
        reader = reader.schema(RAW_LOG_SCHEMA)
    elif name == FEED_BATCHES:
        reader = reader.schema(FEED_SCHEMA)
    elif name in DIMENSION_SCHEMAS:
        reader = reader.schema(DIMENSION_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUEST_LOG)


ROWS_PER_RANGE = 1 << 18
ROWS_PER_READER = 1 << 20
_READERS = "spark.sql.files.minPartitionNum"


@contextmanager
def short_reads(spark: SparkSession, rows: int) -> Iterator[None]:
    """Meanwhile, files with this many rows in all are read by tasks of at most about ``ROWS_PER_READER`` rows.

    A task holds the rows that it deals out, or spills them. Log rows take about fifteen times their size in Parquet, so
    the usual limit in bytes lets a task hold millions of them.
    """
    before = spark.conf.get(_READERS, None)
    readers = max(int(before or spark.sparkContext.defaultParallelism), rows // ROWS_PER_READER + 1)
    spark.conf.set(_READERS, readers)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_READERS)
        else:
            spark.conf.set(_READERS, before)


def time_ranges(deliveries: DataFrame, rows: int) -> DataFrame:
    """The distinct records of about ``rows`` deliveries, dealt into time ranges of bounded size.

    Copies of a record meet in the same range and are dropped there, so this takes one shuffle, and a task needs the
    same memory however long the log is.
    """
    return deliveries.repartitionByRange(rows // ROWS_PER_RANGE + 1, "ts", "seq").distinct()


def write_conformed(records: DataFrame, path: str) -> None:
    """Write a conformed log as Parquet partitioned by event month, sorted by time in each file."""
    (
        records.withColumn(MONTH_PARTITION, month_of("ts"))
        .sortWithinPartitions(MONTH_PARTITION, "ts")
        .write.mode("errorifexists")
        .partitionBy(MONTH_PARTITION)
        .parquet(path)
    )


def read_conformed(spark: SparkSession, folder: str, parts: list[str]) -> DataFrame:
    """The given parts of a written conformed log, with its storage-only month column for pruning."""
    stored = [T.StructField(name, T.StringType()) for name in ("part", MONTH_PARTITION)]
    schema = T.StructType(CONFORMED_SCHEMA.fields + RECEIVED_FIELDS + stored)
    return spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/{part}" for part in parts)).drop("part")


MOST_PARTS = 20
_VERSION = "files array<string>, parts array<string>"


def _conformed_parts(spark: SparkSession, folder: str, files: dict[str, str]) -> list[str]:
    """The folders that hold the conformed rows of the source files, written as far as they are missing.

    ``folder``/versions lists which source files each set of parts covers. Where files have only been added, they
    become one more part, without records that came before. If files have changed or gone, or the parts
    have become many, the log is written anew.
    """
    versions = f"{folder}/versions"
    known = spark.read.schema(_VERSION).json(versions).collect() if path_exists(spark, versions) else []
    covered = max((v for v in known if set(v.files) <= files.keys()), key=lambda v: len(v.files), default=None)
    if covered and len(covered.files) == len(files):
        return covered.parts
    parts, done = (covered.parts, covered.files) if covered and len(covered.parts) < MOST_PARTS else ([], [])
    new = [path for state, path in files.items() if state not in done]
    raw = spark.read.schema(RAW_LOG_SCHEMA).parquet(*new)
    count = raw.count()
    rows = typed_deliveries(raw)
    if parts:
        rows = rows.join(read_conformed(spark, folder, parts).select("seq"), "seq", "left_anti")
    part = f"part={uuid.uuid4().hex[:12]}"
    with short_reads(spark, count):
        write_conformed(time_ranges(rows, count), f"{folder}/{part}")
    spark.createDataFrame([(list(files), [*parts, part])], _VERSION).coalesce(1).write.mode("append").json(versions)
    return [*parts, part]


_written: dict[tuple[str, str], tuple[set[str], DataFrame]] = {}
_lock = threading.Lock()


def conformed_log(spark: SparkSession, tables_dir: str, name: str = REQUEST_LOG) -> DataFrame:
    """The conformed log of a tables folder, written under the work folder and read back.

    Sessions with the same ``spark.checkpoint.dir`` share the written table. It follows the source's files.

    The result keeps storage-only columns next to the conformed ones: ``ts_month``, by which slicing operators
    prune partitions, and what ``conform.received_log`` adds.
    """
    source = table_path(tables_dir, name)
    files = file_states(spark, source)
    folder = stream_dir(spark, f"conformed_{name}", source)
    key = (spark.sparkContext.applicationId, folder)
    with _lock:
        if key not in _written or _written[key][0] != files.keys():
            _written[key] = set(files), read_conformed(spark, folder, _conformed_parts(spark, folder, files))
        return _written[key][1]


def dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A fixed dimension table; it is tiny, so the planner broadcasts it by its file size."""
    return read_table(spark, tables_dir, name)


def paid_channels(spend: DataFrame) -> DataFrame:
    """Channels with a non-zero budget."""
    return spend.where(F.col("spend") != 0)
