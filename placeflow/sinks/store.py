"""Stored tables as versioned Parquet folders.

A table named ``cities`` lives under ``<root>/cities/v000001``, ``v000002``, ...
Each write goes to a new version folder and never over the folder being read,
so a job that reads version k and writes version k + 1 cannot lose its input,
and a stopped job leaves the last committed version readable. A version counts
once Spark's commit has written its ``_SUCCESS`` marker.

Rows are appended as parts of a version, each in a folder beside it that counts once it has
its marker too. A part that a stopped job left half-written is never read, and the same job
writes over it when it runs again. Many small batches can be staged in one write instead, and
are then committed one by one, each by renaming a marker. A table may also start from a seed path outside the root
(the tables a previous loader left), which is read but never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITTED = "_committed-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------------
    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._fs.create(self._Path(path), True).close()

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    # -- versions ------------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        base = f"{self.root}/{name}"
        out = []
        for entry in self.list_names(base):
            if entry.startswith("v") and entry[1:].isdigit():
                if self.exists(f"{base}/{entry}/_SUCCESS"):
                    out.append(int(entry[1:]))
        return sorted(out)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def parts(self, name: str, version: int) -> list[str]:
        """Names of the parts appended to a version, in the order of their names."""
        prefix = f"v{version:06d}+"
        entries = [e for e in self.list_names(f"{self.root}/{name}") if e.startswith(prefix)]
        return sorted(e[len(prefix) :] for e in entries if self.exists(f"{self.root}/{name}/{e}/_SUCCESS"))

    def has_part(self, name: str, part: str) -> bool:
        """Whether the current version holds a part of this name."""
        versions = self.versions(name)
        return bool(versions) and part in self.parts(name, versions[-1])

    def current_paths(self, name: str) -> list[str]:
        """The folders whose rows are all in the table now; none on a first run."""
        versions = self.versions(name)
        if versions:
            path = self.version_path(name, versions[-1])
            return [path, *[f"{path}+{part}" for part in self.parts(name, versions[-1])]]
        seed = self.seeds.get(name)
        return [seed] if seed and self._seed_exists(seed) else []

    def _seed_exists(self, path: str) -> bool:
        """Whether an earlier loader left this table; it may be on another file system."""
        there = self._Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return bool(there.getFileSystem(conf).exists(there))

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The current version with a fixed schema; an empty table on a first run."""
        paths = self.current_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        with_batch = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])
        for path, last in self.staged(name):
            batches = self.spark.read.schema(with_batch).parquet(path)
            rows = rows.union(batches.where(F.col("batch") <= last).drop("batch"))
        return rows

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path."""
        versions = self.versions(name)
        path = self.version_path(name, (versions[-1] + 1) if versions else 1)
        df.write.mode("overwrite").parquet(path)
        return path

    def append(self, name: str, rows: DataFrame, schema: T.StructType | str, part: str | None = None) -> str:
        """Append rows to the current version as a part; ``part`` names it, and a part of
        that name is replaced. A seed is never written to, so the first append after a seed
        copies it."""
        if not self.versions(name):
            self.write(name, self.read(name, schema))
        version = self.versions(name)[-1]
        part = part or f"p{len(self.parts(name, version)) + 1:06d}"
        path = f"{self.version_path(name, version)}+{part}"
        rows.write.mode("overwrite").parquet(path)
        return path

    # -- staged batches --------------------------------------------------------
    def staged(self, name: str) -> list[tuple[str, int]]:
        """Folders of batches staged for the current version, each with the number of its
        last committed batch."""
        versions = self.versions(name)
        if not versions:
            return []
        path = self.version_path(name, versions[-1])
        prefix = f"{path.rsplit('/', 1)[-1]}-staged"
        found = []
        for entry in sorted(e for e in self.list_names(f"{self.root}/{name}") if e.startswith(prefix)):
            folder = f"{self.root}/{name}/{entry}"
            marks = [m for m in self.list_names(folder) if m.startswith(COMMITTED)]
            found += [(folder, int(m[len(COMMITTED) :])) for m in marks]
        return found

    def stage(self, name: str, batches: DataFrame) -> str:
        """Write rows beside the current version and return their path. ``batches`` has the
        table's columns and ``batch``, a bigint counted from 1. A batch is in the table once
        ``commit_batch`` has added it, and not before."""
        path = f"{self.version_path(name, self.versions(name)[-1])}-staged{len(self.staged(name)) + 1:06d}"
        batches.write.mode("overwrite").parquet(path)
        self.touch(f"{path}/{COMMITTED}0")
        return path

    def commit_batch(self, path: str, batch: int) -> None:
        """Add the next batch staged at ``path`` to the table."""
        before, after = (self._Path(f"{path}/{COMMITTED}{n}") for n in (batch - 1, batch))
        if not self._fs.rename(before, after):
            raise RuntimeError(f"batch {batch} does not follow the last committed one of {path}")
