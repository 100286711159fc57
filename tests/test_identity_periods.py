"""Hulls of radio ids over time. Reports and hull ids are made up for the tests; the ids have valid check digits."""

import datetime as dt
import itertools
import random
import struct
from collections import Counter

from quayside.operators import identity_periods

HULLS = ["9000003", "9000015", "9000027"]
D0, END = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
SCHEMA = "mmsi bigint, base_date_time timestamp_ntz, imo string, vessel_type int, cargo int, sog double, geometry binary, msg_id bigint"
POINT = struct.pack("<BIdd", 1, 1, 5.0, 50.0)


def reports(spark, rows):
    """``rows`` has (mmsi, day, imo)."""
    return spark.createDataFrame(
        [(m, dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=d), imo, 70, None, 1.0, POINT, i) for i, (m, d, imo) in enumerate(rows)], SCHEMA
    )


def cheapest(rows):
    """All sequences of hulls tried out; the first of the cheapest, as periods."""
    named = [(d, imo) for d, imo in rows if imo]
    days = sorted({d for d, _ in named})
    counts = Counter(named)
    best = min(
        itertools.product(sorted({imo for _, imo in named}), repeat=len(days)),
        key=lambda s: (
            10 * (len(named) - sum(counts[d, h] for d, h in zip(days, s))) + len(named) * sum(a != b for a, b in zip(s, s[1:])), s
        ),
    )
    starts = [i for i, h in enumerate(best) if i == 0 or best[i - 1] != h]
    for n, i in enumerate(starts):
        after = starts[n + 1] if n + 1 < len(starts) else len(days)
        until = days[after] if after < len(days) else None
        yield (
            best[i], D0 + dt.timedelta(days[i]), END if until is None else D0 + dt.timedelta(until),
            sum(counts[d, best[i]] for d in days[i:after]),
            sum((d >= days[i] or i == 0) and (until is None or d < until) for d, _ in rows),
        )


def test_periods_match_a_search_of_all_sequences(spark):
    rng = random.Random(12)
    rows = []
    for mmsi in range(1, 41):
        owner = rng.sample(HULLS, 2)
        change = rng.randrange(0, 8)
        for _ in range(rng.randrange(1, 40)):
            day = rng.randrange(7)
            hull = rng.choice(HULLS) if rng.random() < 0.2 else owner[day >= change]
            rows.append((mmsi, day, hull if rng.random() < 0.7 else None))
    df = reports(spark, rows)
    df = df.unionByName(df.limit(50))
    periods = identity_periods.identity_periods(df)
    found = identity_periods.with_report_counts(periods, identity_periods.fixes_by_period(df, periods)).collect()
    want = [
        (mmsi, *period) for mmsi in range(1, 41)
        if any(imo for m, _, imo in rows if m == mmsi) for period in cheapest([r[1:] for r in rows if r[0] == mmsi])
    ]
    assert sorted(map(tuple, found)) == sorted(want)
    assert len(want) > 45


def test_reports_take_the_hull_of_their_day(spark):
    a, b = HULLS[:2]
    rows = [(7, 0, None), *[(7, 1, a)] * 4, (7, 3, None), *[(7, 5, b)] * 4, (7, 9, None), (8, 2, None), (0, 2, a)]
    df = reports(spark, rows)
    fixes = identity_periods.fixes_by_period(df, identity_periods.identity_periods(df)).collect()
    assert sorted((r.base_date_time.day - 1, r.vessel_imo) for r in fixes) == sorted([(0, a), *[(1, a)] * 4, (3, a), *[(5, b)] * 4, (9, b)])
    assert {(r.vessel_imo, r.hull_since) for r in fixes} == {(a, dt.date(2024, 1, 2)), (b, dt.date(2024, 1, 6))}


def test_no_named_reports_give_no_periods(spark):
    assert identity_periods.identity_periods(reports(spark, [(7, 0, None)])).collect() == []
