"""Keyed base tables kept as append-only logs.

A keyed base (one stored row per id, null ids always inserted) changes by
upserts: rows newer than the table's high-water mark replace rows with their
id.  Rewriting the table per load would cost its whole size every time, so the
base is kept as a log instead.  Load *v* appends only the rows it keeps, into
version folder *v*, with the running row count and mark observed beside it;
:meth:`KeyedLog.resolved` turns the log into the table (the latest row per
id).  A retried load rewrites the same folder from the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.operators import incremental as inc
from edumart.sources.lake import Lake

# Column holding the micro-batch that wrote a log row.
BATCH_COL = "_batch"


class KeyedLog:
    def __init__(self, lake: Lake, layer: str, name: str, key: str, time_col: str,
                 order_by: Sequence[str] = (), load_col: str = "_loaded_at"):
        self.lake, self.layer, self.name = lake, layer, name
        self.key, self.time_col, self.order_by, self.load_col = key, time_col, tuple(order_by), load_col

    def state(self, version: int) -> tuple[int, object]:
        """Stored row count and high-water mark after ``version`` (nothing before version 0)."""
        if version < 0:
            return 0, None
        kept = self.lake.version_stats(self.layer, self.name, version)
        return kept["rows"], kept["mark"]

    def append(self, staged: DataFrame, version: int) -> None:
        """Apply the load batches in ``staged`` (base rows plus the load column) as ``version``."""
        rows_before, mark_before = self.state(version - 1)
        kept = inc.keep_after_marks(staged, self.time_col, self.load_col, rows_before == 0, mark_before,
                                    self.key, self.order_by)
        latest = inc.one_per_key(kept, self.key, order_by=(self.load_col, *self.order_by))
        latest = latest.withColumn(BATCH_COL, F.lit(version))
        stats = {"rows": F.count(F.lit(1)), "mark": F.max(self.time_col)}

        def running(seen: dict) -> dict:
            marks = [m for m in (mark_before, seen["mark"]) if m is not None]
            return {"rows": rows_before + seen["rows"], "mark": max(marks) if marks else None}

        self.lake.commit(latest, self.layer, self.name, version=version, stats=stats, merge_stats=running)
        self.lake.mark_current(self.layer, self.name, version)

    def rows(self, first: int, last: int) -> DataFrame:
        """Log rows written by loads ``first`` to ``last`` (with the load and version columns).

        After a compaction at load *c*, rows of loads up to *c* come from the
        compacted snapshot, which holds only their latest versions; superseded
        rows never count, so every reader gets the same answer.
        """
        compacted = self.compacted_at()
        if compacted is None or compacted > last:
            log = self.lake.versions_up_to(self.layer, self.name, last, BATCH_COL)
        else:
            log = self.lake.spark.read.parquet(self._compacted_path(compacted))
            if compacted < last:
                log = log.unionByName(self.lake.versions_up_to(self.layer, self.name, last, BATCH_COL, first=compacted + 1))
        return log.filter(F.col(BATCH_COL) >= F.lit(first))

    def _compacted_path(self, version: int) -> str:
        return f"{self.lake.path(self.layer, self.name)}_compacted/c{version:08d}"

    def compacted_at(self) -> int | None:
        """The load up to which the log has been compacted, if it has."""
        return self.lake.marked_version(self.layer, f"{self.name}_compacted")

    def compact(self, version: int | None = None) -> None:
        """Fold the log up to ``version`` (default: the last load) into one snapshot of latest rows.

        The snapshot keeps each row's load and version columns, so later loads
        still resolve against it exactly; readers then list one snapshot plus
        the newer load folders instead of every load since the start.
        """
        if version is None:
            version = self.lake.marked_version(self.layer, self.name)
        if version is None:
            return
        log = self.rows(0, version)
        latest = inc.one_per_key(log, self.key, order_by=(BATCH_COL, self.load_col, *self.order_by))
        latest.write.mode("overwrite").parquet(self._compacted_path(version))
        self.lake.mark_current(self.layer, f"{self.name}_compacted", version)

    def resolve(self, log: DataFrame) -> DataFrame:
        """Latest row per id of the given log rows; null-id rows are all kept."""
        latest = inc.one_per_key(log, self.key, order_by=(BATCH_COL, self.load_col, *self.order_by))
        return latest.drop(BATCH_COL, self.load_col)

    def resolved(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the last completed load): latest row per id, all null ids.

        A max-by aggregate with map-side partial aggregation; readers that need
        it often can write the result as a compacted table.
        """
        if version is None:
            version = self.lake.marked_version(self.layer, self.name)
        if version is None:
            return None
        return self.resolve(self.rows(0, version))
