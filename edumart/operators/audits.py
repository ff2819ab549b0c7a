"""Delivery audits of the event feeds: late arrivals and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_arrivals(feed: DataFrame, time_col: str, load_col: str = "_loaded_at") -> DataFrame:
    """Per load batch: rows, rows with a null event time, and rows a strict high-water mark drops.

    A row is late when its time is at or before the latest time of all earlier
    batches.  The running maximum is taken over per-batch maxima (one row per
    batch) and broadcast back to the rows.
    """
    per_batch = feed.groupBy(load_col).agg(F.max(time_col).alias("_batch_max"))
    # One row per load batch: bounded by the number of loads, not by data volume.
    w = Window.orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(load_col, F.max("_batch_max").over(w).alias("_prior_max"))
    t = F.col(time_col)
    return (
        feed.select(load_col, time_col)
        .join(F.broadcast(marks), load_col)
        .groupBy(load_col)
        .agg(
            F.count(F.lit(1)).alias("batch_rows"),
            F.count_if(t.isNull()).alias("null_time_rows"),
            F.count_if(t.isNotNull() & (t <= F.col("_prior_max"))).alias("late_rows"),
        )
        .withColumnRenamed(load_col, "loaded_at")
    )


def repeated_deliveries(feed: DataFrame, id_col: str) -> DataFrame:
    """Row count, distinct rows, repeats, distinct ids and ids carrying two or more distinct rows.

    Rows are compared on every column, nulls equal to nulls.  Two aggregations:
    distinct rows with their multiplicity, then per id.
    """
    rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_id = rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("_k"), F.sum("_m").alias("_rows"))
    has_id = F.col(id_col).isNotNull()
    out = per_id.agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_k").alias("distinct_rows"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (F.col("_k") > 1)).alias("conflicting_ids"),
    )
    return out.select(
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("long")
        .alias("repeated_rows"),
        F.col("distinct_ids").cast("long"),
        F.col("conflicting_ids").cast("long"),
    )
