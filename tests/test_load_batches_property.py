"""Property: applying many load batches in one pass equals applying them one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edumart.operators.incremental import apply_load_batches

BASE = dt.datetime(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),             # id (null ids are always inserted)
    st.one_of(st.none(), st.integers(0, 6)),             # event time offset in hours, or null
    st.integers(0, 3),                                    # load batch number
    st.integers(0, 2),                                    # update counter (tie-break within a batch)
)


def sequential(rows):
    """Apply batches in load order, one at a time, with plain Python."""
    stored = []
    for load in sorted({r[2] for r in rows}):
        batch = [r for r in rows if r[2] == load]
        if stored:
            times = [r[1] for r in stored if r[1] is not None]
            mark = max(times) if times else None
            batch = [] if mark is None else [r for r in batch if r[1] is not None and r[1] > mark]
        best = {}
        loose = []
        for r in batch:
            if r[0] is None:
                loose.append(r)
            elif r[0] not in best or r[3] > best[r[0]][3]:
                best[r[0]] = r
        stored = [r for r in stored if r[0] is None or r[0] not in best] + list(best.values()) + loose
    return sorted(((r[0], r[1]) for r in stored), key=_order)


def _order(pair):
    return tuple((v is None, v if v is not None else 0) for v in pair)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_one_pass_equals_sequential(spark, rows):
    # Rows whose id repeats within a batch differ only by the update counter, as corrections do.
    seen = {}
    clean = []
    for r in rows:
        k = (r[0], r[2], r[3])
        if r[0] is not None and k in seen:
            continue
        seen[k] = True
        clean.append(r)
    data = [(i, None if t is None else BASE + dt.timedelta(hours=t), BASE + dt.timedelta(days=load), u)
            for i, t, load, u in clean]
    loads = spark.createDataFrame(data, "id long, t timestamp_ntz, _loaded_at timestamp_ntz, u long")
    empty = spark.createDataFrame([], "id long, t timestamp_ntz, u long")
    got = apply_load_batches(empty, loads, "id", "t", order_by=("u",)).collect()
    mine = sorted(((r.id, None if r.t is None else int((r.t - BASE).total_seconds() // 3600)) for r in got),
                  key=_order)
    assert mine == sequential(clean)
