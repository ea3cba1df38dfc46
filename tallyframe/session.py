"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs never rely on start-up settings of the session they are given.  Folders for
intermediate tables and stream checkpoints come from the session's
``spark.checkpoint.dir`` (a shared folder on a cluster); a private temporary
folder is created only when that setting is absent in a local session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyframe") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Local disks only: skip the checksum side file Hadoop's local file
        # system writes next to every output file.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in a local session without one, a new temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or temporary_root(sc.master))
    return sc.getCheckpointDir()


def temporary_root(master: str) -> str:
    """A new temporary folder, for local sessions only: a cluster's machines would not share it."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    return tempfile.mkdtemp(prefix="tallyframe-ckpt-")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tallyframe/{name}-{uuid.uuid4().hex[:12]}"


class StepTables:
    """Tables between the steps of one run of a job, in a new work folder of their own.

    Together they are often larger than the job's input, so a job drops those that its
    result no longer needs."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = work_dir(spark, name)
        self._written: set[str] = set()

    def store(self, table: DataFrame, name: str) -> DataFrame:
        """Write the table and read it again, so nothing needs the shuffle files it was made from."""
        before = self._spark.conf.get(SHUFFLE_CLEANUP)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            table.write.parquet(f"{self._folder}/{name}")
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, before)
        self._written.add(name)
        return self._spark.read.schema(table.schema).parquet(f"{self._folder}/{name}")

    def keep_only(self, *names: str) -> None:
        """Delete the tables that were stored here, but for those named."""
        for name in sorted(self._written.difference(names)):
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """List and read files in few tasks, however small they are; large ones are still split.

    Spark counts each file as 4 MB and lists each folder in a task of its own, so a hundred
    thousand small files make thousands of tasks that do next to nothing.  Holds for files
    that are listed or read inside the ``with`` block."""
    wanted = {
        "spark.sql.files.openCostInBytes": str(64 << 10),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
    }
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Needed only by steps that run Python on executors (pandas UDFs and
    ``mapInPandas``).  The package's modules are zipped once per Spark context
    and distributed with ``addPyFile``."""
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="tallyframe-pkg-")
    archive = f"{folder}/tallyframe.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(root.rglob("*.py")):
            z.write(path, path.relative_to(root.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
