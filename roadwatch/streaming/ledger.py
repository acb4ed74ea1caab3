"""Per-micro-batch output folders that survive replays and crashed writes.

``foreachBatch`` may run a batch again after a failure.  Each batch
writes into ``<root>/batch=<id>/attempt=<run>``; an attempt counts only
once Spark's success marker is in it, a batch with a committed attempt
is never written again, and readers take one committed attempt per
batch.  Nothing is ever deleted.

With ``compact_every`` set, every that many batches the rows of all
batches so far are also written as one consolidated folder
(``<root>/compacted/upto=<id>/attempt=<run>``).  Readers then take the
newest consolidation below the batch they ask for plus the few batches
after it, so the number of folders a batch reads stays bounded however
long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch import workspace


class BatchLedger:
    """Per-batch output folders under ``root`` in one file format (see the module description)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 compact_every: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.compact_every = compact_every
        self._committed: dict[int, str] = {}
        self._options: dict = {}

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def committed(self, batch_id: int) -> str | None:
        """Path of the batch's committed attempt, if any."""
        if batch_id in self._committed:
            return self._committed[batch_id]
        d = self._batch_dir(batch_id)
        for name in workspace.list_children(self.spark, d):
            path = f"{d}/{name}"
            if workspace.is_committed(self.spark, path):
                self._committed[batch_id] = path
                return path
        return None

    def write(self, df: DataFrame, batch_id: int, **options) -> bool:
        """Write the batch's rows unless the batch is already committed; True when written."""
        self._options = options
        if self.committed(batch_id) is not None:
            return False
        path = f"{self._batch_dir(batch_id)}/attempt={workspace.run_id()}"
        df.write.mode("errorifexists").options(**options).format(self.fmt).save(path)
        self._committed[batch_id] = path
        return True

    def batch_ids(self) -> list[int]:
        ids = []
        for name in workspace.list_children(self.spark, self.root):
            if name.startswith("batch="):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def _compactions(self) -> dict[int, str]:
        """Committed consolidations by the last batch they include."""
        out = {}
        base = f"{self.root}/compacted"
        for name in workspace.list_children(self.spark, base):
            if not name.startswith("upto="):
                continue
            upto = int(name.split("=", 1)[1])
            for attempt in workspace.list_children(self.spark, f"{base}/{name}"):
                path = f"{base}/{name}/{attempt}"
                if workspace.is_committed(self.spark, path):
                    out[upto] = path
                    break
        return out

    def paths(self, before: int | None = None) -> list[str]:
        """Folders holding the rows of all batches (or of batches below ``before``)."""
        limit = before if before is not None else 1 << 62
        done = [u for u in self._compactions() if u < limit]
        start = max(done) if done else -1
        out = [self._compactions()[start]] if done else []
        for b in self.batch_ids():
            if start < b < limit:
                p = self.committed(b)
                if p is not None:
                    out.append(p)
        return out

    def read(self, schema: T.StructType | str, before: int | None = None, **options) -> DataFrame:
        paths = self.paths(before)
        reader = self.spark.read.schema(schema).options(**options).format(self.fmt)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return reader.load(paths)

    def read_batch(self, batch_id: int, schema: T.StructType | str, **options) -> DataFrame:
        """The rows of one committed batch."""
        return self.spark.read.schema(schema).options(**options).format(self.fmt).load(self.committed(batch_id))

    def maybe_compact(self, batch_id: int, schema: T.StructType | str) -> bool:
        """After batch ``batch_id``, consolidate all batches so far when it is time to."""
        if not self.compact_every or (batch_id + 1) % self.compact_every:
            return False
        if batch_id in self._compactions():
            return False
        rows = self.read(schema, before=batch_id + 1)
        path = f"{self.root}/compacted/upto={batch_id:012d}/attempt={workspace.run_id()}"
        rows.write.mode("errorifexists").options(**self._options).format(self.fmt).save(path)
        return True
