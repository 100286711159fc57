"""Port-call detection on hand-built tracks, and against a sequential model."""

import datetime as dt
import random

import pytest

from quayside.operators.voyages import detect_port_calls

T0 = dt.datetime(2024, 1, 1)


def calls(spark, tracks, chunk_seconds=86_400, chunk_rows=1_000_000):
    """Calls found on each track, all tracks detected in one run as different vessels."""
    rows = [
        (i + 1, str(vessel), T0 + dt.timedelta(hours=h), fence)
        for vessel, fixes in enumerate(tracks)
        for i, (fence, h) in enumerate(fixes)
    ]
    fixes = spark.createDataFrame(rows, "msg_id long, vessel_imo string, base_date_time timestamp_ntz, unlocode string")
    found = [[] for _ in tracks]
    for r in detect_port_calls(fixes, chunk_seconds=chunk_seconds, chunk_rows=chunk_rows).orderBy("arrival_ts").collect():
        found[int(r.vessel_imo)].append(
            (r.unlocode, (r.arrival_ts - T0).total_seconds() / 3600, (r.departure_ts - T0).total_seconds() / 3600)
        )
    return found


def parse(text):
    out = []
    for tok in text.split():
        fence = None if tok[0] == "x" else tok[0]
        out.append((fence, float(tok[1:])))
    return out


# Letters are ports, x is open sea, numbers are hours. Worked out by hand from the
# rules: two fixes outside end a stay, stays under an hour don't count, and a return
# to the same port within twelve hours belongs to the same call.
CASES = {
    "one stay": ("x0 K2 K4.5 K7 x9 x10 x12", [("K", 2, 7)]),
    "too short": ("K1 K1.5 x3 x4 x5", []),
    "one stray fix": ("M0 M3 x4 M6 M9 x10 x11", [("M", 0, 9)]),
    "back after eight hours": ("K0 K2 x3 x4 x5 K10 K14", [("K", 0, 14)]),
    "back after exactly twelve hours": ("K0 K2 x3 x4 K14 K15", [("K", 0, 15)]),
    "back after eighteen hours": ("K0 K2 x3 x4 K20 K24", [("K", 0, 2), ("K", 20, 24)]),
    "another port between": ("K0 K3 M9 M15 K18 K22", [("K", 0, 3), ("M", 9, 15), ("K", 18, 22)]),
    "a single fix": ("K5", []),
    "short stay before a long one": ("K0 K0.75 x2 x3 K6 K9", [("K", 6, 9)]),
    "short stay after a long one": ("K0 K4 x5 x6 K7", [("K", 0, 7)]),
    "short stays don't add up": ("K0 K0.5 x1 x2 K4 K4.25 x5 x6", []),
    "silent for ten days": ("M0 M240", [("M", 0, 240)]),
}


@pytest.mark.parametrize("chunk_seconds", [86_400, 3600])
def test_hand_built_tracks(spark, chunk_seconds):
    # Chunks of one hour split every track across many chunk boundaries.
    got = calls(spark, [parse(text) for text, _ in CASES.values()], chunk_seconds=chunk_seconds)
    want = [[(f, float(a), float(d)) for f, a, d in expected] for _, expected in CASES.values()]
    assert dict(zip(CASES, got)) == dict(zip(CASES, want))


def sequential_calls(fixes, debounce=2, min_dwell=1.0, gap=12.0):
    """A direct state machine over one track, written for the test."""
    stays = []
    cur = None
    last_inside = None
    for n, (fence, h) in enumerate(fixes, start=1):
        if fence is None:
            continue
        if cur and cur[0] == fence and n - last_inside <= debounce:
            cur[2] = h
        else:
            if cur:
                stays.append(tuple(cur))
            cur = [fence, h, h]
        last_inside = n
    if cur:
        stays.append(tuple(cur))
    out = []
    chain = []
    for s in stays + [None]:
        if s is not None and chain and chain[-1][0] == s[0] and s[1] - chain[-1][2] <= gap:
            chain.append(s)
            continue
        if chain:
            good = [c for c in chain if c[2] - c[1] >= min_dwell]
            if good:
                out.append((chain[0][0], good[0][1], chain[-1][2]))
        chain = [s] if s is not None else []
    return out


def random_tracks(steps, count=200, seed=11):
    rng = random.Random(seed)
    for _ in range(count):
        h = 0.0
        track = []
        for _ in range(rng.randint(1, 30)):
            h += rng.choice(steps)
            track.append((rng.choice(["A", "B", None, None]), h))
        yield track


def test_matches_sequential_model(spark):
    tracks = list(random_tracks([0.25, 0.5, 1.0, 3.0, 13.0]))
    assert calls(spark, tracks, chunk_seconds=1800) == [sequential_calls(t) for t in tracks]


def test_narrow_chunks_for_a_busy_track_change_nothing(spark):
    # One row per chunk on average forces minute-wide chunks, so stays and
    # chains cross many chunk boundaries.
    tracks = list(random_tracks([0.0625, 0.25, 1.0, 3.0, 13.0], seed=12))
    assert calls(spark, tracks, chunk_rows=1) == [sequential_calls(t) for t in tracks]
