"""Layered storage: bronze, silver and gold tables as Parquet folders below one root.

Rebuilt tables are overwritten in place.  Incremental and history tables are
never overwritten while a plan may still read them: each new state goes to a
new version folder, and the table's current version is the latest one written.
Reading a freshly written table back also cuts the lineage of long-running
loops, so plans stay short however many runs a job chains.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[tuple[str, str], int] = {}
        self._schemas: dict[tuple[str, str], object] = {}
        self._stats: dict[tuple[str, str, int], dict] = {}

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    # Rebuilt tables -------------------------------------------------------
    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_by: str | None = None, spread_by: str | None = None) -> DataFrame:
        """Write ``df`` as the table and return a scan of what was written.

        With ``partition_by`` the table is laid out in one folder per value (for
        example per event date), so readers filtering on it skip whole folders.
        Rows are range-partitioned on ``(partition_by, spread_by)`` first: each
        task writes a contiguous run of values, and a value holding a large
        share of the rows is still split across tasks by ``spread_by``.
        """
        path = self.path(layer, name)
        writer_df = df
        if partition_by is not None:
            keys = [partition_by] + ([spread_by] if spread_by else [])
            writer_df = df.repartitionByRange(*keys)
            writer_df.write.mode(mode).partitionBy(partition_by).parquet(path)
            scanned = self.spark.read.parquet(path)
            return scanned.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
        writer_df.write.mode(mode).parquet(path)
        return self.spark.read.parquet(path)

    def write_many(self, tables: dict[str, DataFrame], layer: str, workers: int = 4) -> dict[str, DataFrame]:
        """Write independent tables of one layer side by side; returns a scan of each.

        Each write is its own Spark job, submitted from its own thread, so the
        scheduler can run their stages together instead of one table at a time.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, df, layer, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def read(self, layer: str, name: str) -> DataFrame:
        key = (layer, name)
        if key in self._versions:
            return self.spark.read.parquet(self._version_path(layer, name, self._versions[key]))
        return self.spark.read.parquet(self.path(layer, name))

    def publish_view(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Expose ``df`` as a temporary view named ``{layer}_{name}``; nothing is written."""
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df

    # Versioned tables -----------------------------------------------------
    def _version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.path(layer, name)}/v{version:08d}"

    def current_version(self, layer: str, name: str) -> int | None:
        return self._versions.get((layer, name))

    def commit(self, df: DataFrame, layer: str, name: str, version: int | None = None,
               stats: dict[str, Column] | None = None, merge_stats=None) -> DataFrame:
        """Write the next state of a table to a new version folder and return a scan of it.

        ``version`` may be given explicitly (for example a stream's batch id), which
        makes a retried commit of the same version rewrite the same folder.
        ``stats`` are aggregates observed while the version is written (no extra
        scan) and kept beside it, such as the row count and high-water mark the
        next incremental run needs; ``merge_stats`` may turn them into running
        totals before they are kept.
        """
        key = (layer, name)
        if version is None:
            version = self._versions.get(key, -1) + 1
        path = self._version_path(layer, name, version)
        seen = None
        if stats:
            seen = Observation(f"{layer}_{name}_{version}")
            # The aggregates' own types (analysis only, no job), so a zoneless mark stays zoneless.
            stats_schema = df.agg(*[c.alias(k) for k, c in stats.items()]).schema
            df = df.observe(seen, *[c.alias(k) for k, c in stats.items()])
        df.write.mode("overwrite").parquet(path)
        self._versions[key] = version
        self._schemas[key] = df.schema
        if seen is not None:
            values = seen.get
            if merge_stats is not None:
                values = merge_stats(values)
            row = self.spark.createDataFrame([tuple(values[k] for k in stats)], stats_schema).coalesce(1)
            row.write.mode("overwrite").parquet(f"{self.path(layer, name)}/_stats/v{version:08d}")
            self._stats[(layer, name, version)] = dict(values)
        return self.spark.read.parquet(path)

    def versions_up_to(self, layer: str, name: str, version: int, column: str, first: int = 0) -> DataFrame:
        """The rows of the version folders ``first`` to ``version``, whose ``column`` holds their version number.

        Other folders aren't opened, so a run that is tried again can rewrite its own.
        """
        folders = ",".join(f"v{v:08d}" for v in range(first, version + 1))
        return self.spark.read.parquet(f"{self.path(layer, name)}/{{{folders}}}").filter(F.col(column) <= F.lit(version))

    def version_stats(self, layer: str, name: str, version: int) -> dict | None:
        """The aggregates observed when ``version`` was committed, or None if none were kept."""
        known = self._stats.get((layer, name, version))
        if known is not None:
            return known
        try:
            row = self.spark.read.parquet(f"{self.path(layer, name)}/_stats/v{version:08d}").first()
        except AnalysisException:
            return None
        return None if row is None else row.asDict()

    def current(self, layer: str, name: str, schema=None) -> DataFrame | None:
        """The current version of a versioned table, or an empty frame of ``schema``, or None."""
        key = (layer, name)
        if key in self._versions:
            return self.spark.read.parquet(self._version_path(layer, name, self._versions[key]))
        if schema is not None:
            return self.spark.createDataFrame([], schema)
        return None

    def read_version(self, layer: str, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self._version_path(layer, name, version))

    # Durable marks of committed versions, for jobs that restart.  Marks are only added, never
    # rewritten, so a mark that breaks off while it is written leaves the earlier ones in place.
    def mark_current(self, layer: str, name: str, version: int) -> None:
        mark = self.spark.createDataFrame([(version,)], "version long").coalesce(1)
        mark.write.mode("append").parquet(f"{self.path(layer, name)}/_marks")
        self._versions[(layer, name)] = version

    def marked_version(self, layer: str, name: str) -> int | None:
        """The latest marked version; None only if no mark was ever written."""
        try:
            marks = self.spark.read.schema("version long").parquet(f"{self.path(layer, name)}/_marks")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return marks.agg(F.max("version")).first()[0]

    def read_marked(self, layer: str, name: str) -> DataFrame | None:
        v = self.marked_version(layer, name)
        return None if v is None else self.read_version(layer, name, v)
