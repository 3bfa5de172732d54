"""Stream outputs that hold each micro-batch exactly once, as a folder of its own.

A batch is written beside the others under a hidden name and then renamed, so readers see all of it
or nothing. A batch that is run again after a crash finds its folder and adds nothing. This needs a
file system that renames folders in one step. What a crashed attempt leaves stays hidden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchFolders:
    """The committed batches under ``root``: folders ``batch-<id>``, or ``batch-<id>-<note>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def committed(self) -> dict[int, str]:
        """Names of the committed folders by batch id, in order."""
        root = self._path(self.root)
        if not self._files.exists(root):
            return {}
        names = [status.getPath().getName() for status in self._files.listStatus(root)]
        return dict(sorted((int(name.split("-")[1]), name) for name in names if name.startswith("batch-")))

    def add(self, batch_id: int, rows: DataFrame, note: str | int = "", **options: int) -> bool:
        """Commit ``rows`` as one batch, written with ``options``; False if it was committed before."""
        known = self.committed()
        if batch_id in known:
            return False
        if known and max(known) > batch_id:
            raise ValueError(f"{self.root} holds later batches than {batch_id}: it belongs to another checkpoint")
        pending = f"{self.root}/_pending-{batch_id}-{uuid.uuid4().hex[:12]}"
        rows.write.options(**options).parquet(pending)
        name = f"batch-{batch_id}-{note}" if note != "" else f"batch-{batch_id}"
        if not self._files.rename(self._path(pending), self._path(f"{self.root}/{name}")):
            raise OSError(f"can't rename {pending} to {name}")
        return True

    def size(self, name: str) -> int:
        """Bytes of one committed folder."""
        return self._files.getContentSummary(self._path(f"{self.root}/{name}")).getLength()

    def read(self, schema: T.StructType | str, names: list[str] | None = None) -> DataFrame:
        """The rows of all committed batches, or of those named."""
        names = list(self.committed().values()) if names is None else names
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}" for name in names])


class ChangeLog:
    """A table of one row per key, stored as what each batch changed.

    The newest change of a key counts. Once the changes outweigh the table as it was last folded
    together, they are folded again, so writing follows the number of changes and reading that of
    keys. Folders are never changed or removed, so a slow reader keeps a valid view; old ones are
    left to the owner's retention.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: str):
        self.key, self.schema = key, schema
        self.changes = BatchFolders(spark, f"{root.rstrip('/')}/changes")
        self.folded = BatchFolders(spark, f"{root.rstrip('/')}/folded")

    def _newest(self) -> tuple[list[str], list[str]]:
        """Names of the last fold (one or none) and of the changes after it."""
        folds = self.folded.committed()
        last = max(folds, default=-1)
        return list(folds.values())[-1:], [name for i, name in self.changes.committed().items() if i > last]

    def read(self) -> DataFrame:
        fold, later = self._newest()
        base = self.folded.read(self.schema, fold)
        if not later:
            return base
        changes = self.changes.read(self.schema, later)
        columns = [c for c in base.columns if c not in self.key]
        batch = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)/[^/]*$", 1).cast("long")
        every = base.withColumn("_batch", F.lit(-1).cast("long")).unionByName(changes.withColumn("_batch", batch))
        newest = every.groupBy(*self.key).agg(F.max_by(F.struct(*columns), "_batch").alias("row"))
        return newest.select(*[f"row.{c}" if c in columns else c for c in base.columns])

    def add(self, batch_id: int, changed: DataFrame) -> None:
        """Store the rows that a batch changed."""
        self.changes.add(batch_id, changed)
        fold, later = self._newest()
        if len(later) > 1 and sum(map(self.changes.size, later)) > sum(map(self.folded.size, fold)):
            self.folded.add(batch_id, self.read())
