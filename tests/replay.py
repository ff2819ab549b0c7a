"""A one-batch-at-a-time replay of load batches in pandas, as the expected result of incremental jobs."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq

# feed -> (event type, id column, event-time column, tie-break column or None)
FEEDS = {
    "enrollments": ("enrollment", "enrollment_id", "enrollment_date", "updated_at"),
    "course_views": ("view", "view_id", "view_date", None),
    "completions": ("completion", "completion_id", "completion_date", None),
    "feedbacks": ("feedback", "feedback_id", "submitted_at", None),
    "user_interactions": ("interaction", "interaction_id", "timestamp", None),
}


def _none(v):
    return None if pd.isna(v) else v


def replay_feed(folder: str, feed: str, last_load=None) -> list[tuple]:
    """Stored rows (event type, id, user, course, time) after applying every load batch up to ``last_load`` in order."""
    tag, id_col, t_col, tie = FEEDS[feed]
    cols = [id_col, "user_id", "course_id", t_col, "_loaded_at"] + ([tie] if tie else [])
    df = pq.read_table(f"{folder}/{feed}.parquet", columns=cols).to_pandas()
    if last_load is not None:
        df = df[df["_loaded_at"] <= last_load]
    stored: list[dict] = []
    for _, batch in sorted(df.groupby("_loaded_at", dropna=False), key=lambda kv: kv[0]):
        rows = batch.to_dict("records")
        if stored:
            times = [r[t_col] for r in stored if _none(r[t_col]) is not None]
            mark = max(times) if times else None
            rows = [] if mark is None else [r for r in rows if _none(r[t_col]) is not None and r[t_col] > mark]
        keyed: dict = {}
        unkeyed = []
        for r in rows:
            k = _none(r[id_col])
            if k is None:
                unkeyed.append(r)
                continue
            best = keyed.get(k)
            if best is None or (tie and _none(r[tie]) is not None and (_none(best[tie]) is None or r[tie] > best[tie])):
                keyed[k] = r
        ids = set(keyed)
        stored = [r for r in stored if _none(r[id_col]) is None or r[id_col] not in ids] + list(keyed.values()) + unkeyed
    out = []
    for r in stored:
        t = _none(r[t_col])
        out.append((tag, _none(r[id_col]), _none(r["user_id"]), _none(r["course_id"]),
                    None if t is None else pd.Timestamp(t).to_pydatetime()))
    return out
