"""Lake storage: where jobs write their tables, and how they replace them safely.

Every table is a Parquet folder under one lake root. The root is always an
argument; the helpers here only build paths under it. On a cluster the root
must be shared storage (HDFS, object store), never a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORKDIR_CONF = "spark.tradelake.workdir"
CODEC = "zstd"  # ids and fee shares hardly shrink with faster codecs, and they fill most of the tables
RUNS = "run_id string, slot int, number long"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the configured work folder, else the checkpoint folder.

    The checkpoint folder is read from the session (``spark.checkpoint.dir``).
    Only a local-mode session that has neither gets a private folder of its
    own; a cluster session without one is an error, because executors on
    other machines could not see a local folder.
    """
    conf = spark.conf.get(WORKDIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/")
    if sc.master.startswith("local"):
        ckpt = tempfile.mkdtemp(prefix="tradelake-")
        sc.setCheckpointDir(ckpt)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(
        f"set {WORKDIR_CONF} or spark.checkpoint.dir to a shared folder before running jobs"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh lake root for one run of a job, under the shared folder."""
    return f"{shared_root(spark)}/tradelake/{name}-{uuid.uuid4().hex[:12]}"


class Lake:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            # Only a missing table is an absent one; any other fault must not look like an empty table.
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        try:
            return self.read(name, schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def remove(self, name: str) -> None:
        """Delete a folder of this lake; callers pass only what they wrote in the same run."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        grouped: DataFrame | None = None,
        allow_empty: bool = True,
        probe: DataFrame | None = None,
    ) -> None:
        """Replace a whole table with ``df``.

        ``df`` must not read the table it replaces: Spark deletes the target
        before reading the source. ``grouped`` holds more rows for it, read from
        a table stored by the same partitions: they are copied without a
        shuffle. With ``allow_empty=False`` an empty result
        raises instead of wiping the stored table. ``probe`` is a cheaper
        frame that is empty exactly when ``df`` is (such as the input scan of
        a job that keeps every input row); testing it avoids running the
        job's shuffles once for the test and again for the write.
        """
        if not allow_empty and (probe if probe is not None else df).isEmpty():
            raise ValueError(
                f"refusing to replace {self.path(name)} with an empty result; "
                "pass allow_empty=True to do so"
            )
        rows = _by_partition(df, partition_by)
        writer = (rows if grouped is None else rows.unionByName(grouped)).write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = _by_partition(df, partition_by).write.mode("append").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str], grouped: bool = False) -> None:
        """Rewrite only the partitions present in ``df``; all others stay untouched.

        ``grouped`` says that ``df`` reads a table stored by the same partitions. Its files then already
        hold rows of one partition each, and are copied without a shuffle.
        """
        (
            (df if grouped else _by_partition(df, partition_by))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    # -- tables that live from run to run ---------------------------------

    def published_run(self, name: str) -> str | None:
        """The run whose rows a published table holds, or None if it was never published."""
        found = self._published(name)
        return found and found["run_id"]

    def publish(
        self, df: DataFrame, name: str, run_id: str, schema: StructType,
        partition_by: list[str] | None = None, allow_empty: bool = False, grouped: DataFrame | None = None,
    ) -> bool:
        """Replace a table that must never be missing or half written, and say whether it was replaced.

        The rows go to the one of the table's two folders that is not in use, and then one small record
        makes that folder the table. A run that stops before leaves the old rows in place; starting it again
        writes the unused folder anew. ``df`` may therefore read the table itself. An empty result replaces
        nothing unless allowed, and neither does a run that is published already. ``grouped`` is as in ``replace``. One run at a time may write a table.
        """
        now = self._published(name)
        if now and now["run_id"] == run_id:
            return False
        slot = 1 - now["slot"] if now else 0
        self.replace(df, f"{name}/{slot}", partition_by, grouped)
        if not allow_empty and self.read(f"{name}/{slot}", schema).isEmpty():
            return False
        self._record(name, run_id, slot, now["number"] + 1 if now else 0)
        return True

    def read_published(self, name: str, schema: StructType) -> DataFrame:
        """The rows of the last published run; none if there was no run yet."""
        now = self._published(name)
        return self.read(f"{name}/{now['slot']}", schema) if now else self.spark.createDataFrame([], schema)

    def read_replaced(self, name: str, schema: StructType) -> DataFrame:
        """The rows that the last published run replaced, which stay until the next run writes."""
        now = self._published(name)
        return self.read(f"{name}/{1 - now['slot']}", schema) if now and now["number"] else self.spark.createDataFrame([], schema)

    def _published(self, name: str) -> Row | None:
        return self.read_or_empty(f"{name}/_runs", RUNS).orderBy(F.desc("number")).first()

    def _record(self, name: str, run_id: str, slot: int, number: int) -> None:
        self.append(self.spark.createDataFrame([(run_id, slot, number)], RUNS).coalesce(1), f"{name}/_runs")


def _by_partition(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution coalesce small groups and
    split large ones to the advisory size, so each partition folder gets a
    few well-sized files instead of one small file per task, and a hot
    month or bucket is still written by several tasks.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)
