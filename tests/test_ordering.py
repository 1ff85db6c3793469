"""Sessionization and late-event scans against brute-force versions."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tidepool.operators.ordering import late_events, sessionize


def _brute_sessions(rows, gap=timedelta(minutes=30)):
    out = []
    for user, grp in pd.DataFrame(rows, columns=["user_id", "ts", "event_type"]).groupby("user_id"):
        grp = grp.sort_values("ts")
        start = prev = None
        events = buys = 0
        for ts, et in zip(grp.ts, grp.event_type):
            if prev is not None and ts - prev > gap:
                out.append((user, start, prev, events, buys))
                start, events, buys = None, 0, 0
            start = ts if start is None else start
            events += 1
            buys += et == "purchase"
            prev = ts
        out.append((user, start, prev, events, buys))
    return sorted(out)


def test_sessions_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = datetime(2025, 3, 1, 22, 0)
    rows = []
    for user in ["hot", "a", "b "]:                      # "b " differs from "b"
        t = base
        for _ in range(200 if user == "hot" else 20):
            t += timedelta(minutes=int(rng.choice([1, 5, 29, 30, 31, 90, 600])))
            rows.append((user, t, "purchase" if rng.random() < 0.2 else "page_view"))
    rows.append(("a", rows[-1][1], "page_view"))      # equal times stay in one session
    df = spark.createDataFrame(rows, "user_id string, ts timestamp_ntz, event_type string")
    got = sorted(tuple(r) for r in sessionize(df).select(
        "user_id", "session_start", "session_end", "events", "purchases").collect())
    assert got == _brute_sessions(rows)


def test_late_events_independent_of_bucketing(spark):
    rng = np.random.default_rng(9)
    base = datetime(2025, 1, 1)
    rows, t = [], base
    for i in range(1, 400):
        t += timedelta(minutes=int(rng.integers(0, 40)))
        ts = t - timedelta(hours=int(rng.integers(0, 5))) if rng.random() < 0.1 else t
        rows.append((i * 3, None if rng.random() < 0.02 else ts))
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz")
    expected, running = [], None
    for i, ts in rows:
        if ts is not None and running is not None and ts < running - timedelta(hours=1):
            expected.append((i, ts, running, int((running - ts).total_seconds() // 1)))
        if ts is not None:
            running = ts if running is None else max(running, ts)
    for per_bucket in [7, 50, 1_000_000]:
        got = sorted(tuple(r) for r in late_events(df, rows_per_bucket=per_bucket).collect())
        assert got == expected


def test_late_events_carry_the_running_maximum(spark):
    df = spark.createDataFrame([(10, datetime(2025, 1, 1, 8))], "id bigint, ts timestamp_ntz")
    got = late_events(df, carried_max=datetime(2025, 1, 1, 10)).collect()
    assert [(r["id"], r["lateness_seconds"]) for r in got] == [(10, 7200)]
