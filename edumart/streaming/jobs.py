"""Structured Streaming jobs over landing folders of load files.

Every job reads a folder as a file stream (each new file is read once; the
checkpoint records which files were taken) and writes through
``foreachBatch`` into folders named by the micro-batch id, then moves the
table's current-version marker.  A micro-batch retried after a failure
rewrites the same folder from the same input, and a restarted query resumes
at the next batch id, so every load is applied exactly once however often the
job is stopped.

Keyed bases are append-only logs (each micro-batch adds only the rows it keeps)
resolved to the latest row per id when read, so a micro-batch costs the size
of the batch.  Sessions and daily counts are small derived tables rewritten
per micro-batch from the previous version.  A micro-batch may hold several
load batches; the keyed-upsert jobs apply them in load order within the
micro-batch (see :func:`edumart.operators.incremental.apply_load_batches`),
which gives the same tables as one micro-batch per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edumart.operators import incremental as inc
from edumart.operators import sessions as sess
from edumart.sources.csv import DATE_FORMAT, EMPTY_MARK, TIMESTAMP_FORMAT, restore_empty_strings
from edumart.sources.keyed_log import BATCH_COL, KeyedLog
from edumart.sources.lake import Lake


def _previous(lake: Lake, layer: str, name: str, epoch: int) -> DataFrame | None:
    return lake.read_version(layer, name, epoch - 1) if epoch > 0 else None


def _commit(lake: Lake, df: DataFrame, layer: str, name: str, epoch: int, stats=None) -> DataFrame:
    out = lake.commit(df, layer, name, version=epoch, stats=stats)
    lake.mark_current(layer, name, epoch)
    return out


def keyed_upsert_stream(spark: SparkSession, stream: DataFrame, lake: Lake, name: str, to_base: Callable,
                        key: str, time_col: str, checkpoint: str, order_by: Sequence[str] = (),
                        load_col: str = "_loaded_at") -> StreamingQuery:
    """Keep the keyed base ``silver/name`` current from a stream of load rows; returns the started query.

    The base is an append-only log: micro-batch *e* writes only the rows it
    keeps (strictly newer than the base's high-water mark, one per id) into
    version folder *e*, so a micro-batch costs the size of the batch, not of
    the table.  The running row count and mark are kept beside each version,
    so the next batch needs no scan.  :func:`current_base` resolves the log to
    the latest row per id.  ``to_base`` maps raw rows to base rows and must
    keep ``load_col``.  Runs until the available files are processed
    (``availableNow``); call it again when more files land.
    """

    log = KeyedLog(lake, "silver", name, key, time_col, order_by=order_by, load_col=load_col)

    def apply(batch: DataFrame, epoch: int) -> None:
        log.append(to_base(batch), epoch)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_base(lake: Lake, name: str, key: str, order_by: Sequence[str] = (),
                 load_col: str = "_loaded_at") -> DataFrame | None:
    """The keyed base as of the last completed micro-batch: the latest logged row per id, all null-id rows."""
    return KeyedLog(lake, "silver", name, key, "", order_by=order_by, load_col=load_col).resolved()


def parquet_load_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A stream of the Parquet load files landing in ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)


def csv_load_stream(spark: SparkSession, glob: str, schema: str, sep: str = ";") -> DataFrame:
    """A stream of headered CSV load files matching ``glob`` (same dialect as :func:`read_csv`)."""
    df = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("emptyValue", EMPTY_MARK)
        .csv(glob)
    )
    return restore_empty_strings(df)


def append_stream(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append each new file's rows to a Parquet table; the file sink's log makes it exactly once."""
    return (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def live_sessions(lake: Lake, name: str, version: int, users: DataFrame | None = None) -> DataFrame:
    """Sessions as of micro-batch ``version``: every logged session not retired by then.

    With ``users`` (a frame of ``user_id``) both logs are narrowed to those
    users before they meet, so only their slices are shuffled.
    """
    made = lake.versions_up_to("gold", name, version, MADE_COL)
    retired = lake.versions_up_to("gold", f"{name}_retired", version, BATCH_COL)
    if users is not None:
        made = made.join(users, "user_id", "left_semi")
        retired = retired.join(users, "user_id", "left_semi")
    return made.join(retired.select("user_id", "session_start", MADE_COL), ["user_id", "session_start", MADE_COL],
                     "left_anti")


# Column holding the micro-batch that formed a logged session.
MADE_COL = "_made"


def session_stream(spark: SparkSession, stream: DataFrame, lake: Lake, checkpoint: str,
                   gap: dt.timedelta = dt.timedelta(minutes=30), name: str = "interaction_sessions") -> StreamingQuery:
    """Maintain inactivity-gap sessions per user from a click stream, late events included.

    The sessions table is a log: micro-batch *e* forms sessions from its events
    and from the live sessions they touch (same user, within ``gap`` of the
    user's new events), logs the merged sessions as version *e*, and logs the
    absorbed sessions as retired in version *e* of ``name_retired``.  Only the
    touched users' live sessions are read, and each micro-batch writes the size
    of its own result.  :func:`current_sessions` gives the live table.
    """
    g = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap.total_seconds()))

    def apply(batch: DataFrame, epoch: int) -> None:
        fresh = sess.points_to_intervals(batch, gap)
        span = fresh.groupBy("user_id").agg(F.min("start").alias("_lo"), F.max("last").alias("_hi"))
        if epoch > 0:
            mine = live_sessions(lake, name, epoch - 1, users=span.select("user_id"))
            touching = (F.col("last_event") >= F.col("_lo") - g) & (F.col("session_start") <= F.col("_hi") + g)
            candidates = mine.join(span, "user_id").filter(touching).select(
                "user_id", "session_start", "last_event", "events", MADE_COL)
        else:
            candidates = spark.createDataFrame([], "user_id long, session_start timestamp_ntz, "
                                                   "last_event timestamp_ntz, events long, _made long")
        items = candidates.select("user_id", F.col("session_start").alias("start"),
                                  F.col("last_event").alias("last"), F.col("events").alias("n"))
        merged = sess.as_sessions(sess.islands(items.unionByName(fresh), gap)).withColumn(MADE_COL, F.lit(epoch))
        retired = candidates.select("user_id", "session_start", MADE_COL).withColumn(BATCH_COL, F.lit(epoch))
        lake.commit(retired, "gold", f"{name}_retired", version=epoch)
        lake.commit(merged, "gold", name, version=epoch)
        lake.mark_current("gold", name, epoch)

    return (
        stream.select("user_id", "timestamp").writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_sessions(lake: Lake, name: str = "interaction_sessions") -> DataFrame | None:
    """The live sessions table after the last completed micro-batch."""
    version = lake.marked_version("gold", name)
    return None if version is None else live_sessions(lake, name, version).drop(MADE_COL)


def daily_active_stream(stream: DataFrame, lake: Lake, checkpoint: str, name: str = "daily_active_users",
                        user_col: str = "user_id", time_col: str = "timestamp") -> StreamingQuery:
    """Distinct active users per event date, updated as files arrive.

    A stateful de-duplication of (date, user) pairs feeds a per-date count in
    update mode; each micro-batch's changed dates replace their rows in the
    versioned table.  Late rows still update their date, since no watermark
    discards them; the state holds one entry per distinct (date, user) pair.
    """
    pairs = (
        stream.filter(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
        .select(F.to_date(time_col).alias("event_date"), F.col(user_col).alias("user_id"))
        .dropDuplicates(["event_date", "user_id"])
    )
    counts = pairs.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users"))

    def apply(batch: DataFrame, epoch: int) -> None:
        stored = _previous(lake, "gold", name, epoch)
        fresh = batch.select("event_date", F.col("active_users").cast("long"))
        nxt = fresh if stored is None else inc.upsert(stored, fresh, "event_date")
        _commit(lake, nxt, "gold", name, epoch)

    return (
        counts.writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
