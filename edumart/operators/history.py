"""Type-2 history (slowly changing dimensions) by the update-timestamp strategy.

A history table holds the tracked columns plus ``dbt_scd_id``,
``dbt_updated_at``, ``dbt_valid_from`` and ``dbt_valid_to``; validity is
half-open and a null end marks the open version.  One snapshot run is one
full outer join of the open versions with the current source rows on the key,
so each run costs a single shuffle of the open versions and the source,
whatever the history's length.

Rules per key:

* no open version: open one from its ``updated_at``, or from its last close if
  that is later, so a returning key never overlaps its past;
* ``updated_at`` later than the open version's start: close it then and open
  a new one (even if nothing else changed);
* equal, earlier or null ``updated_at``, or an open version with a null
  start: nothing changes;
* key absent from the source (with ``close_deleted``): close it at ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from edumart.functions.calendar import ts_literal

META = ("dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to")


def empty_history(spark: SparkSession, source: DataFrame) -> DataFrame:
    """An empty history table for the columns of ``source``."""
    fields = list(source.schema.fields) + [
        StructField("dbt_scd_id", StringType()),
        StructField("dbt_updated_at", TimestampNTZType()),
        StructField("dbt_valid_from", TimestampNTZType()),
        StructField("dbt_valid_to", TimestampNTZType()),
    ]
    return spark.createDataFrame([], StructType(fields))


def _version_id(key: str) -> F.Column:
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(F.col(key).cast("string"), F.lit("")),
            F.coalesce(F.date_format("updated_at_", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")),
            F.coalesce(F.date_format("dbt_valid_from", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")),
        )
    )


def snapshot_parts(open_versions: DataFrame, closed_versions: DataFrame, source: DataFrame, key: str,
                   as_of: dt.datetime | str, updated_at: str = "updated_at",
                   close_deleted: bool = True) -> tuple[DataFrame, DataFrame]:
    """One snapshot run on a history kept as open versions plus closed versions.

    Returns ``(next_open, newly_closed)``.  Closed versions never change, so a
    run rewrites only the open versions (one row per key) and appends the
    versions it closes.  The closed versions are read only for source keys
    that have no open version (new or returning keys), to start their new
    version after their last close.
    """
    as_of_lit = ts_literal(as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of)))
    cols = source.columns

    reopening = source.select(key).join(open_versions.select(key), key, "left_anti")
    last_close = (closed_versions.join(reopening, key, "left_semi")
                  .groupBy(key).agg(F.max("dbt_valid_to").alias("_last_close")))

    o = open_versions.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols + list(META)]).alias("_open"))
    s = source.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_src"))
    s = s.join(last_close.withColumnRenamed(key, "_k"), "_k", "left")
    j = o.join(s, "_k", "full_outer")

    src_ts = F.col(f"_src.{updated_at}")
    open_from = F.col("_open.dbt_valid_from")
    has_open = F.col("_open").isNotNull()
    has_src = F.col("_src").isNotNull()
    changed = has_open & has_src & (src_ts > open_from)
    deleted = has_open & ~has_src & F.lit(close_deleted)
    new_key = ~has_open & has_src
    ordered = cols + list(META)

    # Open versions that end now: closed by a newer update, or as deleted.
    end = F.when(changed, src_ts).when(deleted, as_of_lit)
    open_rows = j.filter(has_open).select(
        *[F.col(f"_open.{c}").alias(c) for c in cols],
        F.col("_open.dbt_scd_id").alias("dbt_scd_id"),
        F.col("_open.dbt_updated_at").alias("dbt_updated_at"),
        F.col("_open.dbt_valid_from").alias("dbt_valid_from"),
        end.alias("dbt_valid_to"),
    )
    still_open = open_rows.filter(F.col("dbt_valid_to").isNull()).select(*ordered)
    newly_closed = open_rows.filter(F.col("dbt_valid_to").isNotNull()).select(*ordered)

    # New versions: for changed keys from the update, for new or returning keys
    # from the later of the update and the last close.
    start = F.when(changed, src_ts).otherwise(
        F.when(F.col("_last_close").isNull(), src_ts).otherwise(F.greatest(src_ts, F.col("_last_close")))
    )
    opened = j.filter(changed | new_key).select(
        *[F.col(f"_src.{c}").alias(c) for c in cols],
        F.col(f"_src.{updated_at}").alias("updated_at_"),
        start.alias("dbt_valid_from"),
    )
    opened = opened.select(
        *cols,
        _version_id(key).alias("dbt_scd_id"),
        F.col("updated_at_").alias("dbt_updated_at"),
        "dbt_valid_from",
        F.lit(None).cast("timestamp_ntz").alias("dbt_valid_to"),
    )
    return still_open.unionByName(opened.select(*ordered)), newly_closed


def snapshot(history: DataFrame, source: DataFrame, key: str, as_of: dt.datetime | str,
             updated_at: str = "updated_at", close_deleted: bool = True) -> DataFrame:
    """The history after one snapshot run of ``source`` (one row per key) at ``as_of``."""
    ordered = source.columns + list(META)
    closed = history.filter(F.col("dbt_valid_to").isNotNull())
    open_ = history.filter(F.col("dbt_valid_to").isNull())
    next_open, newly_closed = snapshot_parts(open_, closed, source, key, as_of, updated_at, close_deleted)
    return closed.select(*ordered).unionByName(newly_closed).unionByName(next_open)


def history_of_deliveries(rows: DataFrame, key: str, load: str, updated_at: str = "updated_at") -> DataFrame:
    """The history that one snapshot run for every load would leave, built at once from the rows of all loads.

    Each run takes a key's row of latest ``updated_at`` in its load, and keys that a load
    lacks stay open.  So an update becomes a version if the load that first brings it
    brings nothing later, and no load before did.  Rows without a key, a load or an update time
    take no part; of rows that differ in other columns only, the smallest counts.

    Copies are reduced before the rows of a key meet, so only its distinct updates are ordered.
    """
    columns = [c for c in rows.columns if c != load]
    known = rows.filter(F.col(key).isNotNull() & F.col(load).isNotNull() & F.col(updated_at).isNotNull())
    updates = known.groupBy(key, updated_at).agg(F.min(F.struct(load, *columns)).alias("_row"))
    later = Window.partitionBy(key).orderBy(F.col(updated_at).desc())
    overtaken = F.min(f"_row.{load}").over(later.rowsBetween(Window.unboundedPreceding, -1)) <= F.col(f"_row.{load}")
    versions = updates.withColumn("_overtaken", F.coalesce(overtaken, F.lit(False))).filter(~F.col("_overtaken"))
    versions = versions.withColumn("dbt_valid_to", F.lag(updated_at).over(later))
    versions = versions.select("_row.*", F.col(updated_at).alias("updated_at_"), F.col(updated_at).alias("dbt_valid_from"), "dbt_valid_to")
    return versions.select(*columns, _version_id(key).alias("dbt_scd_id"), F.col("updated_at_").alias("dbt_updated_at"),
                           "dbt_valid_from", "dbt_valid_to")


def open_versions_per_key(history: DataFrame, key: str) -> DataFrame:
    """Keys holding more than one open version (empty when the history is sound)."""
    return (
        history.filter(F.col("dbt_valid_to").isNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
    )


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Pairs of consecutive versions of a key that overlap (empty when the history is sound).

    Versions are ordered by start within each key; the previous version must
    end at or before the next one starts.
    """
    w = Window.partitionBy(key).orderBy(F.col("dbt_valid_from").asc_nulls_first())
    prev_end = F.lag(F.coalesce("dbt_valid_to", ts_literal(dt.datetime(9999, 12, 31)))).over(w)
    return history.select(key, "dbt_valid_from", prev_end.alias("_prev_end")).filter(
        F.col("_prev_end") > F.col("dbt_valid_from")
    )


def version_at(events: DataFrame, history: DataFrame, key: str, columns: list[str], time: str = "event_timestamp",
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Every event with ``columns`` of the version of its ``key`` that was valid at its ``time``.

    A version holds from its start, included, to its end, excluded; without an end it
    still holds.  Versions of a key don't overlap, so there is one row per event, with
    nulls where no version fits.  The join is on the key and the times only narrow it,
    so adaptive execution can deal a very active key's events to several tasks.
    """
    at, start, end = F.col(f"e.{time}"), F.col(f"v.{valid_from}"), F.col(f"v.{valid_to}")
    valid = (F.col(f"e.{key}") == F.col(f"v.{key}")) & (at >= start) & (end.isNull() | (at < end))
    joined = events.alias("e").join(history.alias("v"), valid, "left")
    return joined.select(*[F.col(f"e.{c}") for c in events.columns], *[F.col(f"v.{c}") for c in columns])
