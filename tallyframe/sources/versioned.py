"""Versioned current-state tables on any Hadoop file system.

A table is a folder of numbered versions ``v=00000001``, ``v=00000002``, ...;
each holds ``data`` (Parquet) and ``batches`` (the ids of the input batches
applied so far).  A version counts once its ``batches`` folder is complete,
so readers never see a half-written version, and a writer never overwrites
the version it reads: it writes the next number and readers switch to it.
Recording applied batch ids makes merges idempotent across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop API, so HDFS and object stores work) --
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), path

    def _listed_versions(self) -> list[tuple[int, bool]]:
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "batches/_SUCCESS"))
                out.append((int(name[2:]), bool(done)))
        return sorted(out)

    def version(self) -> int | None:
        committed = [v for v, done in self._listed_versions() if done]
        return committed[-1] if committed else None

    def _path(self, v: int) -> str:
        return f"{self.root}/v={v:08d}"

    def current_path(self) -> str | None:
        """The folder of the newest complete version."""
        v = self.version()
        return None if v is None else self._path(v)

    def exists(self) -> bool:
        return self.version() is not None

    def read(self) -> DataFrame | None:
        v = self.version()
        return None if v is None else self.spark.read.parquet(f"{self._path(v)}/data")

    def applied_batches(self) -> set[str]:
        v = self.version()
        if v is None:
            return set()
        rows = self.spark.read.parquet(f"{self._path(v)}/batches").collect()
        return {r.batch_id for r in rows}

    def next_path(self) -> str:
        """The folder of the next version (never an existing one, complete or not)."""
        listed = self._listed_versions()
        return self._path((listed[-1][0] if listed else 0) + 1)

    def commit(self, df: DataFrame, batch_ids: set[str] | None = None,
               extras: dict[str, DataFrame] | None = None, anew: bool = False) -> DataFrame:
        """Write ``df`` (and any ``extras``, such as a quarantine, beside it) as
        the next version and return the data as read back.  Nothing existing is
        overwritten or removed.  A version made ``anew`` starts a new list of batches."""
        applied = (set() if anew else self.applied_batches()) | set(batch_ids or ())
        path = self.next_path()
        df.write.mode("errorifexists").parquet(f"{path}/data")
        for name, extra in (extras or {}).items():
            extra.write.mode("errorifexists").parquet(f"{path}/{name}")
        self.complete(path, applied)
        return self.spark.read.parquet(f"{path}/data")

    def complete(self, path: str, batch_ids: set[str] | None = None) -> None:
        """Make the version in ``path`` count, once all its files are written."""
        log = self.spark.createDataFrame([(b,) for b in sorted(batch_ids or ())], "batch_id string")
        log.coalesce(1).write.mode("errorifexists").parquet(f"{path}/batches")

    def read_extra(self, name: str) -> DataFrame | None:
        v = self.version()
        return None if v is None else self.spark.read.parquet(f"{self._path(v)}/{name}")
