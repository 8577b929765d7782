"""Where jobs write their tables, and a table that commits one micro-batch at a time.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can read what another wrote and a lost executor loses no
result. Each run takes a fresh sub-folder; nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in local mode without one gets a fresh scratch folder on this
    machine; on a cluster the setting is required, since every executor must
    reach the folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder that every executor can "
                "read and write, for example on HDFS or an object store"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadlens-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/leadlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to a fresh folder and read back, so that the planner knows their size."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_dir(spark: SparkSession, name: str, *settings: object) -> str:
    """The folder of a stream's tables and checkpoint: the same in every process for the same settings."""
    digest = hashlib.sha256(repr(settings).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/leadlens/{name}-{digest}"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that holds it."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """The paths of a file, or of the files of a folder, by their names, sizes and times."""
    fs, hpath = _fs(spark, path)
    found = [f for f in fs.listStatus(hpath) if not f.getPath().getName().startswith(("_", "."))]
    return {f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}": f.getPath().toString() for f in found}


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


class EpochTable:
    """A Parquet table written by a streaming ``foreachBatch`` sink, exactly once per epoch.

    Each attempt at an epoch writes its rows to ``data/epoch=E/attempt=A`` and
    then commits by creating the empty marker ``commits/E-A``. Readers take only
    committed attempts, so a half-written retry is invisible, and an epoch that
    is already committed is skipped when the stream replays it after a
    restart. Nothing is overwritten or deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def committed(self) -> dict[int, str]:
        """Committed epochs and the attempt that holds each one's rows."""
        out: dict[int, str] = {}
        for name in list_names(self.spark, f"{self.path}/commits"):
            epoch, _, attempt = name.partition("-")
            if epoch.isdigit() and attempt:
                e = int(epoch)
                out[e] = min(attempt, out.get(e, attempt))
        return out

    def is_committed(self, epoch: int) -> bool:
        return epoch in self.committed()

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write one epoch's rows and commit them; a no-op when the epoch is already committed."""
        if self.is_committed(epoch):
            return
        attempt = uuid.uuid4().hex
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").partitionBy(
            *self.partition_by
        ).parquet(self._data_path(epoch, attempt))
        touch(self.spark, f"{self.path}/commits/{epoch}-{attempt}")

    def _data_path(self, epoch: int, attempt: str) -> str:
        return f"{self.path}/data/epoch={epoch}/attempt={attempt}"

    def _read(self, epochs: dict[int, str]) -> DataFrame:
        if not epochs:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("epoch", F.lit(None).cast("bigint"))
        schema = T.StructType(
            self.schema.fields
            + [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())]
        )
        paths = [self._data_path(e, a) for e, a in sorted(epochs.items())]
        data = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return data.drop("attempt")

    def read_all(self, before: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of every committed epoch in (``after``, ``before``), with their ``epoch`` number."""
        epochs = {
            e: a
            for e, a in self.committed().items()
            if (before is None or e < before) and (after is None or e > after)
        }
        return self._read(epochs)

    def newest(self, before: int | None = None) -> int | None:
        """The newest committed epoch (before ``before``), or None."""
        epochs = [e for e in self.committed() if before is None or e < before]
        return max(epochs) if epochs else None

    def read_epoch(self, epoch: int) -> DataFrame:
        """Rows of one committed epoch, with its ``epoch`` number."""
        attempt = self.committed().get(epoch)
        return self._read({epoch: attempt} if attempt else {})

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Rows of the newest committed epoch only (a snapshot table); empty before the first commit."""
        epochs = {e: a for e, a in self.committed().items() if before is None or e < before}
        if not epochs:
            return self._read({}).drop("epoch")
        newest = max(epochs)
        return self._read({newest: epochs[newest]}).drop("epoch")
