"""Operators against brute-force versions on small generated rows.

The generated rows include NULL keys and times, exact repeats, ties and
events many days before or after their anchors.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from classlens.operators.intervals import overlapping_intervals, point_in_interval
from classlens.operators.nearest import latest_after, nearest_events
from classlens.operators.runs import runs_of
from classlens.operators.sequence import sequence_number
from classlens.operators.versions import latest_per_key
from tests.helpers import assert_same_rows

T0 = dt.datetime(2025, 1, 1)


def _events(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice([1, 2, 3, None]) if rnd.random() < 0.95 else None
        t = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 20, 6)) if rnd.random() > 0.03 else None
        rows.append((key, t, rnd.randrange(5), rnd.choice([0, 1, None])))
    rows += rows[:20]  # exact repeats
    return rows


def _anchors(seed, n=60):
    rnd = random.Random(seed + 1)
    rows = {(rnd.choice([1, 2, 3, 4, None]), T0 + dt.timedelta(hours=rnd.randrange(-48, 24 * 22, 6))) for _ in range(n)}
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def _brute(anchors, events, direction, k=2):
    out = {}
    for key, t in anchors:
        if key is None or t is None:
            continue
        cands = [e for e in events if e[0] == key and e[1] is not None]
        if direction == "before":
            cands = sorted([e for e in cands if e[1] < t], key=lambda e: (e[1], e[2], e[3] if e[3] is not None else -1), reverse=True)
        elif direction == "after":
            cands = sorted([e for e in cands if e[1] > t], key=lambda e: (e[1], e[2], e[3] if e[3] is not None else -1))
        else:
            top = sorted(cands, key=lambda e: (e[1], e[2], e[3] if e[3] is not None else -1), reverse=True)[:k]
            cands = [e if e[1] > t else None for e in top] + [None] * (k - len(top))
            out[(key, t)] = tuple(None if e is None else (e[1], e[2], e[3]) for e in cands)
            continue
        picked = [(e[1], e[2], e[3]) for e in cands[:k]]
        out[(key, t)] = tuple(picked)
    return out


def _run(spark, seed, direction, k=2):
    ev_rows, an_rows = _events(seed), _anchors(seed)
    ev = spark.createDataFrame(ev_rows, "k bigint, t timestamp_ntz, v int, p int")
    an = spark.createDataFrame(an_rows, "k bigint, t timestamp_ntz")
    if direction == "latest":
        df = latest_after(an, ev, "k", "t", ["v", "p"], k=k)
        got = {(r.k, r.t): tuple(None if e is None else (e.t, e.v, e.p) for e in r.nearest) for r in df.collect()}
    else:
        df = nearest_events(an, ev, "k", "t", ["v", "p"], k=k, direction=direction)
        got = {(r.k, r.t): tuple((e.t, e.v, e.p) for e in r.nearest) for r in df.collect()}
    return got, _brute(an_rows, ev_rows, direction, k)


def test_nearest_before_matches_brute_force(spark):
    for seed in (1, 2):
        got, want = _run(spark, seed, "before")
        assert got == want


def test_nearest_after_matches_brute_force(spark):
    for seed in (3, 4):
        got, want = _run(spark, seed, "after")
        assert got == want


def test_latest_after_matches_brute_force(spark):
    got, want = _run(spark, 5, "latest")
    assert got == want


def test_latest_per_key_prefers_null_version_and_is_idempotent(spark):
    rows = [(1, "a", 5), (1, "b", None), (1, "c", 7), (2, "d", 3), (2, "d", 3), (3, "e", None), (3, "f", None)]
    df = spark.createDataFrame(rows, "k bigint, v string, ver bigint")
    once = latest_per_key(df, ["k"], "ver")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "b", None), (2, "d", 3), (3, "e", None)]
    assert_same_rows(latest_per_key(once, ["k"], "ver").collect(), once.collect(), "idempotent")
    shuffled = latest_per_key(df.repartition(5).orderBy(F.rand(7)), ["k"], "ver")
    assert_same_rows(shuffled.collect(), once.collect(), "order independent")


def test_sequence_number_equals_row_number(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([1, 2]), T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 6, 5)) if rnd.random() > 0.1 else None, i)
            for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id int")
    got = {(r.k, r.id): r.seq for r in sequence_number(df, "k", "t", [F.col("id")]).collect()}
    want = {}
    for key in (1, 2):
        mine = sorted([r for r in rows if r[0] == key], key=lambda r: (r[1] is None, r[1] or T0, r[2]))
        want.update({(key, r[2]): i + 1 for i, r in enumerate(mine)})
    assert got == want


def test_point_in_interval_matches_brute_force(spark):
    rnd = random.Random(11)
    points = [(i, rnd.choice([1, 2, None]), T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 15))) for i in range(150)]
    spans = []
    for j in range(40):
        a = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 15))
        b = a + dt.timedelta(hours=rnd.randrange(-20, 24 * 4))  # some swapped bounds
        spans.append((j, rnd.choice([1, 2, None]), a, b if rnd.random() > 0.05 else None))
    p = spark.createDataFrame(points, "pid int, k bigint, t timestamp_ntz")
    s = spark.createDataFrame(spans, "sid int, k bigint, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.pid, r.sid) for r in point_in_interval(p, s, "k", "t", "s", "e").collect())
    want = sorted(
        (pi, si) for pi, pk, t in points for si, sk, a, b in spans
        if pk is not None and pk == sk and b is not None and a <= t <= b
    )
    assert got == want


def test_runs_of_matches_brute_force(spark):
    rnd = random.Random(13)
    rows = [(rnd.choice([1, 2]), T0 + dt.timedelta(hours=i), i, rnd.choice([0, 0, 1, None])) for i in range(200)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id bigint, p int")
    got = sorted(
        tuple(r) for r in runs_of(df, "k", ["t", "id", "p"], "t", F.coalesce(F.col("p") == 0, F.lit(False))).collect()
    )
    want = []
    for key in (1, 2):
        run = []
        for r in sorted([r for r in rows if r[0] == key], key=lambda r: (r[1], r[2])):
            if r[3] == 0:
                run.append(r)
            else:
                if run:
                    want.append((key, run[0][1], run[-1][1], len(run)))
                run = []
        if run:
            want.append((key, run[0][1], run[-1][1], len(run)))
    assert got == sorted(want)


def _overlap_brute(rows):
    """Same report by comparing every pair of intervals of a key."""
    valid = sorted({r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and r[1] < r[2]},
                   key=lambda r: (r[0], r[1], r[2], r[3]))
    out = []
    for i, a in enumerate(valid):
        same = [b for b in valid if b[0] == a[0]]
        pos = same.index(a)
        earlier = max(same[:pos], key=lambda b: (b[2], b[1], b[3]), default=None)
        later = same[pos + 1] if pos + 1 < len(same) else None
        if earlier is not None and earlier[2] > a[1]:
            out.append(a + (earlier[3],))
        elif later is not None and later[1] < a[2]:
            out.append(a + (later[3],))
    return sorted(out)


def test_overlapping_intervals_matches_brute_force(spark):
    rnd = random.Random(21)
    rows = set()
    for i in range(300):
        start = T0 + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60, 15))
        # Lengths up to a day and a half, so some intervals cross midnight and
        # reach sessions two buckets later; length 0 and negative ones are odd rows.
        length = dt.timedelta(minutes=rnd.choice([-30, 0, 45, 60, 90, 600, 2160]))
        rows.add((rnd.choice([1, 2, 3]), start, start + length, i))
    rows |= {(None, T0, T0 + dt.timedelta(hours=1), 900), (1, None, T0, 901), (1, T0, None, 902)}
    rows = list(rows)
    df = spark.createDataFrame(rows, "k bigint, s timestamp_ntz, e timestamp_ntz, id bigint")
    got = overlapping_intervals(df, "k", "s", "e", ["id"]).select("k", "s", "e", "id", F.col("conflict")["id"])
    assert sorted(tuple(r) for r in got.collect()) == _overlap_brute(rows)


def test_overlapping_intervals_hot_key_across_days(spark):
    # One key holds every interval: back-to-back hours never overlap, and a
    # single long interval reaching over three days overlaps each of them.
    rows = [(7, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h + 1), h) for h in range(96)]
    rows.append((7, T0 + dt.timedelta(hours=10, minutes=30), T0 + dt.timedelta(hours=80), 1000))
    df = spark.createDataFrame(rows, "k bigint, s timestamp_ntz, e timestamp_ntz, id bigint")
    got = overlapping_intervals(df, "k", "s", "e", ["id"]).select("k", "s", "e", "id", F.col("conflict")["id"])
    assert sorted(tuple(r) for r in got.collect()) == _overlap_brute(rows)
    assert got.count() == 71


def _runs_brute(rows):
    out = []
    for key in sorted({r[0] for r in rows}):
        run = []
        ordered = sorted([r for r in rows if r[0] == key],
                         key=lambda r: (r[1] is not None, r[1] or T0, r[2]))
        for r in ordered:
            if r[3] == 0:
                run.append(r)
            else:
                if run:
                    out.append((key, run[0][1], run[-1][1], len(run)))
                run = []
        if run:
            out.append((key, run[0][1], run[-1][1], len(run)))
    return sorted(out, key=repr)


def test_runs_of_sparse_days_and_null_times_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        # Up to four rows a day over two months with empty days between, so
        # some days hold only non-member rows and runs cross several days.
        day = rnd.choice(range(0, 60, rnd.choice([1, 2, 3])))
        t = T0 + dt.timedelta(days=day, hours=rnd.choice([8, 12, 16, 20]))
        rows.append((rnd.choice([1, 2, 3]), t, i, rnd.choice([0, 0, 0, 1, None])))
    rows += [(1, None, 1000, 0), (1, None, 1001, 0), (2, None, 1002, 1)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id bigint, p int")
    got = runs_of(df, "k", ["t", "id", "p"], "t", F.coalesce(F.col("p") == 0, F.lit(False)))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _runs_brute(rows)


def test_nearest_three_events_each_way_match_brute_force(spark):
    for direction in ("before", "after", "latest"):
        got, want = _run(spark, 31, direction, k=3)
        assert got == want, direction
