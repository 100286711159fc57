import datetime as dt
import itertools

from pyspark.sql import functions as F

from quayside.operators import dimensions


def test_surrogates_are_dense_in_key_order(spark):
    df = spark.createDataFrame([(c,) for c in ["XKZZZ", "XKAAA", "QMQQQ"] + [f"P{i:04d}" for i in range(500)]], "unlocode string")
    out = dimensions.assign_surrogate(df.repartition(7), ["unlocode"]).collect()
    by_key = {r.unlocode: r.surrogate_key for r in out}
    ordered = sorted(by_key)
    assert [by_key[k] for k in ordered] == list(range(1, len(ordered) + 1))


def test_surrogates_of_a_large_table_have_no_gaps_or_repeats(spark, scratch):
    rows = 2_000_000
    big = spark.range(rows).select(F.xxhash64("id").alias("code"), F.col("id").alias("x"), F.repeat(F.lit("pad"), 5).alias("pad"))
    dimensions.assign_surrogate(big.repartition(16), ["code"]).write.parquet(f"{scratch}/keys")
    keys = spark.read.parquet(f"{scratch}/keys").agg(
        F.count("*"), F.count_distinct("surrogate_key"), F.min("surrogate_key"), F.max("surrogate_key")
    )
    assert tuple(keys.first()) == (rows, rows, 1, rows)


def snaps(spark, rows):
    return spark.createDataFrame(
        [(imo, name, 1, "XX", 70, 1, d) for imo, name, d in rows],
        "imo string, vessel_name string, mmsi bigint, flag_iso2 string, vessel_type int, gross_tonnage int, snapshot_date date",
    )


D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def test_rename_and_revert_gives_three_versions_one_current(spark):
    # Registry rows made up for the test; 8123456 and 7654329 carry valid check digits.
    rows = [
        ("8123456", "ALPHA", D1), ("8123456", "BRAVO", D2), ("8123456", "ALPHA", D3),
        ("7654329", "STEADY", D1), ("7654329", "STEADY ", D2),
        ("IMO 7654329", "STEADY", D3),
        ("7654320", "BAD CHECK DIGIT", D1),
    ]
    out = dimensions.vessel_dimension(snaps(spark, rows)).orderBy("imo", "effective_from").collect()
    a = [r for r in out if r.imo == "8123456"]
    assert [(r.vessel_name, r.effective_from, r.effective_to, r.is_current) for r in a] == [
        ("ALPHA", D1, D2, False), ("BRAVO", D2, D3, False), ("ALPHA", D3, dt.date(9999, 12, 31), True)
    ]
    b = [r for r in out if r.imo == "7654329"]
    assert len(b) == 1 and b[0].is_current
    assert not [r for r in out if r.imo == "7654320"]
    assert len({r.surrogate_key for r in out}) == len(out)


def test_conflicting_names_in_one_snapshot_are_rejected(spark):
    rows = [("8123456", "ALPHA", D1), ("8123456", "ALPHA", D2), ("8123456", "OTHER", D2)]
    accepted, rejected = dimensions.clean_vessel_snapshots(snaps(spark, rows))
    assert sorted((r.imo, r.snapshot_date) for r in accepted.collect()) == [("8123456", D1)]
    assert rejected.where(F.col("reason") == "conflicting_names").count() == 2


def test_incremental_apply_agrees_with_closed_form(spark):
    rows = [
        ("8123456", "ALPHA", D1), ("7654329", "ONE", D1),
        ("8123456", "BRAVO", D2),
        ("8123456", "ALPHA", D3), ("7654329", "TWO", D3),
    ]
    closed = {(r.imo, r.effective_from, r.effective_to, r.vessel_name) for r in dimensions.vessel_dimension(snaps(spark, rows)).collect()}
    cur = None
    for d in (D1, D2, D3):
        snap = snaps(spark, [r for r in rows if r[2] == d])
        cur = dimensions.vessel_dimension(snap, cur)
    again = dimensions.vessel_dimension(snap, cur)
    inc = {(r.imo, r.effective_from, r.effective_to, r.vessel_name) for r in cur.collect()}
    assert inc == closed
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cur.collect()))
    assert cur.where("is_current").groupBy("imo").count().where("count > 1").count() == 0


def test_only_the_newest_snapshot_keeps_the_stored_history(spark):
    # Registry rows made up for the test.
    stored = dimensions.vessel_dimension(snaps(spark, [
        ("8123456", "HERON", D1), ("8123456", "EGRET", D2), ("7654329", "PLOVER", D1),
    ]))
    before = {tuple(r) for r in stored.select(*dimensions.VESSEL_COLUMNS).collect()}
    newest = snaps(spark, [("8123456", "HERON", D3)])
    after = dimensions.vessel_dimension(newest, stored)
    rows = {tuple(r) for r in after.select(*dimensions.VESSEL_COLUMNS).collect()}
    assert {r[:4] for r in before} < {r[:4] for r in rows} and len(rows) == 4
    assert {(r.imo, r.vessel_name) for r in after.where("is_current").collect()} == {("8123456", "HERON"), ("7654329", "PLOVER")}
    again = dimensions.vessel_dimension(newest, after).select(*dimensions.VESSEL_COLUMNS)
    assert {tuple(r) for r in again.collect()} == rows


def test_extracts_merge_alike_in_any_order(spark):
    # Registry rows made up for the test. The first hull is missing from the second extract, the last enters late.
    extracts = {
        D1: [("8123456", "HERON"), ("7654329", "PLOVER"), ("9000003", "TERN")],
        D2: [("7654329", "DUNLIN"), ("9000003", "TERN"), ("9000015", "KNOT")],
        D3: [("8123456", "EGRET"), ("7654329", "PLOVER"), ("9000003", "TERN"), ("9000015", "KNOT")],
    }
    ends = {D1: D2, D2: D3, D3: dimensions.OPEN_END}
    want = {
        ("8123456", "HERON", D1, D3), ("8123456", "EGRET", D3, ends[D3]),
        ("7654329", "PLOVER", D1, D2), ("7654329", "DUNLIN", D2, D3), ("7654329", "PLOVER", D3, ends[D3]),
        ("9000003", "TERN", D1, ends[D3]), ("9000015", "KNOT", D2, ends[D3]),
    }
    for order in itertools.permutations(extracts):
        stored, keys = None, {}
        for day in order:
            stored = dimensions.vessel_dimension(snaps(spark, [(*row, day) for row in extracts[day]]), stored)
            found = stored.collect()
            now = {(r.imo, r.vessel_name, r.effective_from): r.surrogate_key for r in found}
            assert len(set(now.values())) == len(found)
            assert all(now[v] == keys[v] for v in now.keys() & keys.keys())
            keys = now
        assert {(r.imo, r.vessel_name, r.effective_from, r.effective_to) for r in found} == want
        assert all(r.is_current == (r.effective_to == ends[D3]) for r in found)


def test_operator_draw_ignores_partitioning(spark):
    vessels = spark.createDataFrame([(f"{9000000 + i}",) for i in range(200)], "imo string")
    carriers = spark.createDataFrame([(c,) for c in ["AAAA", "BBBB", "CCCC"]], "scac string")
    a = {tuple(r) for r in dimensions.assign_operators(vessels.repartition(1), carriers).collect()}
    b = {tuple(r) for r in dimensions.assign_operators(vessels.repartition(9), carriers.repartition(3)).collect()}
    assert a == b and len(a) == 200
