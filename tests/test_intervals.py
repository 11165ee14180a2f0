"""Interval algebra against a day-by-day brute force on small built periods.

The periods include repeats, nested and adjacent spans, one-day spans, a
period whose start lies after its end, and a member with a single period.
"""

import datetime as dt
import random

import pytest

from tenurekit.operators import intervals

D0 = dt.date(2017, 1, 1)


def _periods(seed):
    rng = random.Random(seed)
    rows = []
    for m in range(6):
        for _ in range(rng.randint(1, 8)):
            s = D0 + dt.timedelta(days=rng.randint(0, 80))
            rows.append((f"m{m}", s, s + dt.timedelta(days=rng.randint(0, 20))))
    rows += [
        ("m0", D0, D0 + dt.timedelta(days=5)),
        ("m0", D0, D0 + dt.timedelta(days=5)),  # repeated
        ("m0", D0 + dt.timedelta(days=6), D0 + dt.timedelta(days=6)),  # adjacent one-day
        ("m0", D0 + dt.timedelta(days=2), D0 + dt.timedelta(days=3)),  # nested
        ("m1", D0 + dt.timedelta(days=9), D0 + dt.timedelta(days=4)),  # start after end
        ("solo", D0 + dt.timedelta(days=30), D0 + dt.timedelta(days=40)),
    ]
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "msno string, start_date date, end_date date")


def _covered(rows):
    days = {}
    for m, s, e in rows:
        cur = s
        while cur <= e:
            days.setdefault(m, {}).setdefault(cur, 0)
            days[m][cur] += 1
            cur += dt.timedelta(days=1)
    return days


def _runs(sorted_days):
    runs = []
    for d in sorted_days:
        if runs and d == runs[-1][1] + dt.timedelta(days=1):
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [tuple(r) for r in runs]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_intervals(spark, seed):
    rows = _periods(seed)
    got = sorted(tuple(r) for r in intervals.merge_intervals(_df(spark, rows)).collect())
    expected = sorted((m, s, e) for m, days in _covered(rows).items() for s, e in _runs(sorted(days)))
    assert got == expected


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("min_len", [1, 5])
def test_find_gaps_in_fixed_window(spark, seed, min_len):
    rows = _periods(seed)
    lo, hi = D0 + dt.timedelta(days=10), D0 + dt.timedelta(days=70)
    members = spark.createDataFrame([(m,) for m in {r[0] for r in rows} | {"never"}], "msno string")
    got = sorted(
        (r.msno, r.gap_start, r.gap_end, r.gap_days)
        for r in intervals.find_gaps(_df(spark, rows), lo, hi, min_len, members=members).collect()
    )
    cover = _covered(rows)
    window = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    expected = []
    for m in {r[0] for r in rows} | {"never"}:
        open_days = [d for d in window if d not in cover.get(m, {})]
        for s, e in _runs(open_days):
            if (e - s).days + 1 >= min_len:
                expected.append((m, s, e, (e - s).days + 1))
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [1, 4])
def test_coverage_depth(spark, seed):
    rows = _periods(seed)
    got = {r.msno: (r.max_depth, r.overlap_days) for r in intervals.coverage_depth(_df(spark, rows)).collect()}
    cover = _covered(rows)
    expected = {m: (max(days.values()), sum(1 for v in days.values() if v >= 2)) for m, days in cover.items()}
    assert got == expected


def test_lifetime_and_inactive_periods(spark):
    rows = _periods(9)
    merged = intervals.merge_intervals(_df(spark, rows))
    as_of, origin = "2017-04-30", "2017-01-01"
    life = {r.msno: r for r in intervals.lifetime_summary(merged).collect()}
    gaps = sorted(tuple(r) for r in intervals.inactive_periods(merged, as_of, origin).collect())
    cover = _covered(rows)
    end = dt.date(2017, 4, 30)
    expected_gaps = []
    for m, days in cover.items():
        runs = _runs(sorted(days))
        first, last = runs[0][0], runs[-1][1]
        inner = [(a[1] + dt.timedelta(days=1), b[0] - dt.timedelta(days=1)) for a, b in zip(runs, runs[1:])]
        assert life[m].first_start_date == first and life[m].last_expire_date == last
        assert life[m].gaps_count == len(inner)
        assert life[m].gap_days == sum((e - s).days + 1 for s, e in inner)
        if last < end:
            inner.append((last + dt.timedelta(days=1), end))
        expected_gaps += [(m, s, e, (s - D0).days, (e - D0).days) for s, e in inner]
    assert gaps == sorted(expected_gaps)
