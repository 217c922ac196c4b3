"""A keyed table that a stream fills batch by batch and that is compacted while it grows.

Each batch is a folder of its own, and so is each compaction. A log tells which
folders make up the table: an entry is one small file that appears at once, after its
folder is complete. Readers take what the log names, so a batch or a compaction that
was stopped midway is as if it had never begun, and nobody sees half of one. No
folder is ever changed or deleted.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chartfold.sources import lines as L
from chartfold.streaming.delta import read_export_stream

_LOG = "batch bigint, merged boolean, path string"


@dataclass
class KeyedStore:
    """Per ``key``, the row with the largest values of ``order``, over all batches so far."""

    spark: SparkSession
    path: str
    key: list[str]
    order: list[str] = field(default_factory=list)

    def _entries(self) -> list[Row]:
        try:
            return self.spark.read.schema(_LOG).parquet(os.path.join(self.path, "log")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _live(self) -> tuple[int, list[str]]:
        """The last batch that the table holds (-1 without one), and the folders that make it up."""
        entries = self._entries()
        merged = max(((e.batch, e.path) for e in entries if e.merged), default=(-1, None))
        # A batch logged twice holds the same rows twice; one of them is enough.
        later = {e.batch: e.path for e in entries if not e.merged and e.batch > merged[0]}
        return max([merged[0], *later]), [p for p in (merged[1], *(later[b] for b in sorted(later))) if p]

    def _log(self, batch: int, merged: bool, path: str) -> None:
        entry = self.spark.createDataFrame([(batch, merged, path)], _LOG)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "log"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.key]
        best = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.struct(*self.order)).alias("newest"))
        return best.select(*self.key, *[F.col("newest")[c].alias(c) for c in values])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add a batch; one that is in the table already, because its stream was restarted, is left as it is."""
        if any(e.batch == batch and not e.merged for e in self._entries()):
            return
        path = os.path.join(self.path, "batches", f"{batch}-{uuid.uuid4().hex}")
        self._newest(rows).write.parquet(path)
        self._log(batch, False, path)

    def read(self) -> DataFrame | None:
        """The table as it is now; None before the first batch."""
        paths = self._live()[1]
        return self._newest(self.spark.read.parquet(*paths)) if paths else None

    def compact(self) -> None:
        """Merge all batches so far into one folder and let readers use that instead.

        Rows that a newer one replaces are dropped. The others keep what they are
        compared by, so rows that arrive later win or lose as they would have.
        """
        last, paths = self._live()
        if len(paths) < 2:
            return
        path = os.path.join(self.path, "merged", f"{last}-{uuid.uuid4().hex}")
        self._newest(self.spark.read.parquet(*paths)).write.parquet(path)
        self._log(last, True, path)


def latest_resources(spark: SparkSession, path: str) -> KeyedStore:
    """The store of delta resources: the highest version of each, ties to the latest received and then the highest line."""
    return KeyedStore(spark, path, ["resource_type", "id"], ["version_id", "received", "line_id"])


def fill_store(store: KeyedStore, folder: str, checkpoint: str, compact_every: int = 50, file_glob: str = "*.parquet", max_files: int = 1) -> DataFrame | None:
    """Take all delta lines that lie in ``folder`` into ``store`` and compact it after every ``compact_every`` batches.

    The stream goes on where ``checkpoint`` says that it stopped. Returns the
    latest resources: ``resource_type, id, version_id, line_id, received,
    resource``, the last being the line's text.
    """

    def take(batch: DataFrame, number: int) -> None:
        rows = L.loaded_lines(batch)
        store.add(rows.select("resource_type", "id", "version_id", "line_id", "received", F.col("text").alias("resource")), number)
        if (number + 1) % compact_every == 0:
            store.compact()

    stream = read_export_stream(store.spark, folder, file_glob, max_files)
    stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return store.read()
