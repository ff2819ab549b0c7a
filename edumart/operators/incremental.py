"""Incremental loading: high-water marks, keyed upserts and load-batch replay.

A target table is a DataFrame; each operator returns the *next* state, which
the caller persists to a new location (a plan may not overwrite what it
reads).  Merges are an anti-join on the key plus a union, the Parquet-native
form of ``MERGE``: null keys never match, so null-key rows are always kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from edumart.functions.calendar import ts_literal
from edumart.operators.funnel import enrich_funnel, user_course_funnel


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def high_water_mark(target: DataFrame, column: str):
    """``(empty, mark)``: whether the target has rows, and its largest non-null ``column``.

    One small aggregate job; the mark comes back as a literal so the filter that
    uses it can be pushed into the batch's Parquet scan.
    """
    row = target.agg(F.count(F.lit(1)).alias("n"), F.max(column).alias("m")).first()
    return row["n"] == 0, row["m"]


def newer_than(batch: DataFrame, target: DataFrame, batch_col: str, target_col: str | None = None) -> DataFrame:
    """Batch rows strictly later than the target's high-water mark; all rows if the target is empty.

    Null times, ties and earlier rows drop.  A non-empty target whose column is
    all null has no mark and admits nothing.
    """
    empty, mark = high_water_mark(target, target_col or batch_col)
    if empty:
        return batch
    if mark is None:
        return batch.limit(0)
    return batch.filter(F.col(batch_col) > ts_literal(mark))


def one_per_key(batch: DataFrame, keys: str | Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """One row per non-null key (the greatest ``order_by``); rows with a null key are all kept.

    A max-by aggregate rather than a ranking window, so a hot key is reduced
    inside each map task before the shuffle.
    """
    keys = _cols(keys)
    cols = batch.columns
    keyless = F.lit(False)
    for k in keys:
        keyless = keyless | F.col(k).isNull()
    row = F.struct(*[F.col(c) for c in cols])
    if order_by:
        pick = F.max_by(row, F.struct(*[F.col(c) for c in order_by]))
    else:
        pick = F.max(row)
    # A row without a key gets a number of its own, so it is a group of its own.
    grouped = batch.withColumn("_own", F.when(keyless, F.monotonically_increasing_id())).groupBy(*keys, "_own")
    return grouped.agg(pick.alias("_row")).select("_row.*")


def _conform(target: DataFrame, batch: DataFrame, columns: str) -> tuple[DataFrame, DataFrame]:
    """Align the target and batch schemas: ``ignore``, ``append`` or ``sync``."""
    if columns == "ignore":
        return target, batch.select(*target.columns)
    if columns == "append":
        types = {f.name: f.dataType for f in target.schema.fields}
        extra = [f for f in batch.schema.fields if f.name not in types]
        t = target.select(*target.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
        b = batch.select(
            *[(F.col(c).cast(types[c]) if c in batch.columns else F.lit(None).cast(types[c])).alias(c) for c in target.columns],
            *[F.col(f.name) for f in extra],
        )
        return t, b
    if columns == "sync":
        present = set(target.columns)
        t = target.select(
            *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in batch.schema.fields]
        )
        return t, batch
    raise ValueError(f"unknown column mode {columns!r}")


class DuplicateKeyError(ValueError):
    pass


def upsert(target: DataFrame, batch: DataFrame, keys: str | Sequence[str], columns: str = "ignore",
           null_safe: bool = False, strict: bool = False) -> DataFrame:
    """Replace target rows whose key is in the batch, insert the rest, never delete.

    ``columns``: ``ignore`` keeps the target's columns; ``append`` adds the
    batch's new columns and keeps removed ones (null where absent); ``sync``
    makes the result follow the batch's columns and types.  Keys never match
    on null unless ``null_safe``.  The batch should hold one row per key
    (reduce it with :func:`one_per_key`); with ``strict`` a batch repeating a
    non-null key raises :class:`DuplicateKeyError` (one aggregate job).
    """
    keys = _cols(keys)
    if strict:
        has_key = F.lit(True)
        for k in keys:
            has_key = has_key & F.col(k).isNotNull()
        repeated = batch.filter(has_key).groupBy(*keys).count().filter(F.col("count") > 1)
        if not repeated.isEmpty():
            raise DuplicateKeyError(f"the batch repeats keys on {keys}")
    t, b = _conform(target, batch, columns)
    batch_keys = b.select(*keys).distinct()
    if null_safe:
        cond = [t[k].eqNullSafe(batch_keys[k]) for k in keys]
        kept = t.join(batch_keys, cond, "left_anti")
    else:
        kept = t.join(batch_keys, keys, "left_anti")
    return kept.unionByName(b)


def keep_after_marks(rows: DataFrame, time_col: str, load_col: str, target_empty: bool, target_mark,
                     key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Rows of consecutive load batches that a strict high-water mark admits, batch by batch.

    A batch's rows are admitted when they are later than every row stored before
    it; an empty target takes the first batch whole.  A row counts as stored only
    if it is its id's latest version within its batch, so a correction with an
    earlier event time lowers what its batch adds to the mark.  The marks of all
    batches are computed together and again from what they admit, until they no
    longer change.  Each turn settles at least one more batch, and without such
    corrections two turns are enough.  One value per load reaches the driver.
    """
    loads = [r[0] for r in rows.select(load_col).distinct().orderBy(load_col).collect()]
    types = {f.name: f.dataType for f in rows.schema.fields}
    schema = StructType([StructField(load_col, types[load_col]), StructField("_mark", types[time_col]),
                         StructField("_whole", BooleanType())])

    def admitted(marks: list) -> DataFrame:
        first = [target_empty and i == 0 for i in range(len(loads))]
        table = rows.sparkSession.createDataFrame(list(zip(loads, marks, first, strict=True)), schema)
        later = F.col("_whole") | (F.col(time_col) > F.col("_mark"))
        return rows.join(table, load_col).filter(later).select(*rows.columns)

    marks, added = None, {}
    while True:
        found, mark = [], target_mark
        for load in loads:
            found.append(mark)
            mark = max((t for t in (mark, added.get(load)) if t is not None), default=None)
        if found == marks or len(loads) < 2:
            return admitted(found)
        marks = found
        stored = one_per_key(admitted(marks), (load_col, key), order_by)
        added = dict(stored.groupBy(load_col).agg(F.max(time_col)).collect())


def apply_load_batches(target: DataFrame, loads: DataFrame, key: str, time_col: str, load_col: str = "_loaded_at",
                       order_by: Sequence[str] = (), target_time_col: str | None = None,
                       target_state: tuple[bool, object] | None = None) -> DataFrame:
    """Apply one or more load batches, in load order, to a keyed base table.

    Per batch: keep rows strictly newer than the stored high-water mark (all
    rows while the base is empty), reduce them to one row per non-null key
    (greatest ``order_by``), replace stored rows with that key or insert.
    ``loads`` holds the base's columns plus ``load_col``; the result has the
    base's columns.  Equivalent to applying the batches one at a time.
    ``target_state`` is ``(empty, mark)`` when already known (for example
    observed when the target was written); otherwise the target is scanned.
    """
    if target_state is None:
        target_state = high_water_mark(target, target_time_col or time_col)
    empty, mark = target_state
    kept = keep_after_marks(loads, time_col, load_col, empty, mark, key, order_by)
    latest = one_per_key(kept, key, order_by=(load_col, *order_by))
    cols = [c for c in target.columns]
    return upsert(target, latest.select(*cols), key)


FUNNEL_KEYS = ("user_id", "course_id", "event_type")


def refresh_funnel(target: DataFrame, all_events: DataFrame, mode: str = "new_groups",
                   new_events: DataFrame | None = None) -> DataFrame:
    """Next state of the user-course funnel table after new events arrived.

    ``new_groups``: aggregate all events and merge only groups whose first
    event time is strictly later than the table's latest one; existing groups
    keep their totals even when they grew, and groups with no time never
    enter.  ``exact``: recompute every group touched by ``new_events`` over all
    events and replace those groups (null ids are group values), which equals a
    full rebuild while aggregating only the touched groups.
    """
    if mode == "new_groups":
        groups = user_course_funnel(all_events)
        empty, mark = high_water_mark(target, "first_event_time")
        if empty:
            return groups
        if mark is None:
            return target
        fresh = groups.filter(F.col("first_event_time") > ts_literal(mark))
        return upsert(target, fresh, list(FUNNEL_KEYS))
    if mode == "exact":
        if new_events is None:
            raise ValueError("exact refresh needs the new events")
        touched = new_events.select(*FUNNEL_KEYS).distinct()
        cond = [all_events[k].eqNullSafe(touched[k]) for k in FUNNEL_KEYS]
        regrouped = user_course_funnel(all_events.join(touched, cond, "left_semi"))
        return upsert(target, regrouped, list(FUNNEL_KEYS), null_safe=True)
    raise ValueError(f"unknown refresh mode {mode!r}")


def refresh_enriched_funnel(target: DataFrame, all_events: DataFrame, courses: DataFrame, users: DataFrame) -> DataFrame:
    """Next state of the enriched funnel table: merge enriched groups newer than its latest first time.

    Identical enriched rows (from repeated user rows) are merged once, keyed on
    user, course and event type.
    """
    enriched = enrich_funnel(user_course_funnel(all_events), courses, users)
    empty, mark = high_water_mark(target, "first_event_time")
    if empty:
        return enriched
    if mark is None:
        return target
    fresh = enriched.filter(F.col("first_event_time") > ts_literal(mark)).distinct()
    return upsert(target, fresh, list(FUNNEL_KEYS))
