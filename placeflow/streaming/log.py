"""What a stream's micro-batches leave behind, in a form that stays quick to read.

Every micro-batch writes one folder. Each time ``FAN_IN`` folders are full, their rows are
merged into one folder of the next level, and so on. However long a stream runs, all its
rows lie in a few folders of each level, and each row is rewritten once per level only.

A batch that runs again after a stop writes over its own folder, and reads only what the
batches before it wrote. Merged folders don't replace the ones they were made from: nothing
is deleted that a reader may still use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Folders of one level that are merged into one of the next.
FAN_IN = 8
#: Levels that are looked for; enough for eight billion batches at this fan-in.
MOST_LEVELS = 11


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class BatchLog:
    """The rows that the batches of one stream have written under a folder.

    ``merge`` gives the same result for all rows at once and for rows merged before.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN
    ):
        self.spark, self.root, self.schema, self.merge, self.fan_in = spark, root, schema, merge, fan_in

    def _path(self, level: int, first: int) -> str:
        return f"{self.root}/level={level}/from={first:09d}"

    def folders(self, before: int | None = None) -> list[str]:
        """The fewest folders that together hold every batch so far, or every one ``before``
        a batch."""
        found, first = [], 0
        while before is None or first < before:
            for level in reversed(range(MOST_LEVELS)):
                size = self.fan_in**level
                fits = first % size == 0 and (before is None or first + size <= before)
                if fits and path_exists(self.spark, f"{self._path(level, first)}/_SUCCESS"):
                    found.append(self._path(level, first))
                    first += size
                    break
            else:
                if before is not None:
                    raise FileNotFoundError(f"batch {first} is missing in {self.root}")
                break
        return found

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]

    def rows(self, folders: list[str]) -> DataFrame:
        """The rows in some folders, as they were written."""
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows so far, merged; ``before``: those of earlier batches."""
        return self.merge(self.rows(self.folders(before=before)))

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows, merge folders that are due, and return the rows as written."""
        path = self._path(0, batch_id)
        rows.write.mode("overwrite").parquet(path)
        size = self.fan_in
        level = 1
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = [self._path(level - 1, first + k * size // self.fan_in) for k in range(self.fan_in)]
            self.merge(self.rows(parts)).write.mode("overwrite").parquet(self._path(level, first))
            level, size = level + 1, size * self.fan_in
        return self.rows([path])
