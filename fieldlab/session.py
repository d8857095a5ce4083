"""Session helpers: the shared scratch folder and a session builder for local runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders of the materialised tables that are still in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unused path under the session's checkpoint directory.

    Intermediate tables and round-trip files go to the shared folder named by
    ``spark.checkpoint.dir`` so that every executor sees them and a lost executor
    does not lose them. Only a local-mode session without that setting gets a
    private temporary folder, which is then registered as its checkpoint directory.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a private temporary folder only
    for a local session that has none."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base and not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldlab-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "intermediate", rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and read it back.

    Used where one intermediate result feeds several branches of a plan (for
    example the block table feeding both halves of a range-split scan): the
    branches then read the written rows instead of each recomputing the whole
    pipeline. The table is computed once, kept columnar, and lives in the shared
    folder, so it survives the loss of executors. ``rows_per_file`` bounds the rows of a
    file, as readers hold many rows of one at once; 0 sets no bound. The shuffle files of
    the computation are deleted at its end.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    with shuffles_deleted(spark):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    written = spark.read.parquet(path)
    _FOLDERS[written] = path
    return written


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session's setting ``key`` another value for the jobs that run inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffles_deleted(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each job that runs inside at its end, not when the driver
    happens to collect garbage."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def rows_per_batch(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Hand Python functions at most ``rows`` rows at once in the jobs that run inside, for
    rows so large that the usual number of them doesn't fit into a task's memory."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def write_table(df: DataFrame, path: str | None, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path``, or to one for intermediate
    results if it is None, and return what was written, with the same columns."""
    path = path or scratch_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def discard(*tables: DataFrame) -> None:
    """Delete the folders of materialised tables whose last reader has run.

    Only tables that :func:`materialize` returned have one; others are left alone.
    """
    for table in tables:
        if path := _FOLDERS.pop(table, None):
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fieldlab")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
