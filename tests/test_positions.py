import datetime as dt

from quayside.operators import positions

T = dt.datetime(2024, 1, 1)
SCHEMA = "mmsi bigint, base_date_time timestamp_ntz, imo string, vessel_type int, cargo int, sog double, geometry binary, msg_id bigint"


def reports(spark, rows):
    return spark.createDataFrame(
        [(m, T + dt.timedelta(hours=h) if h is not None else None, imo, 70, None, 1.0, None, i + 1) for i, (m, h, imo) in enumerate(rows)],
        SCHEMA,
    )


# Hull ids made up for the tests, with valid check digits.
HERON, PLOVER = "8123456", "7654329"


def test_a_shared_radio_id_goes_to_the_hull_heard_most(spark):
    heard = reports(spark, [(41, h, PLOVER if h % 3 == 2 else HERON) for h in range(8)] + [(42, 1, PLOVER)])
    ident = sorted((r.mmsi, r.imo, r.fixes, r.candidates) for r in positions.resolve_identity(heard).collect())
    assert ident == [(41, HERON, 6, 2), (42, PLOVER, 1, 1)]
    q = positions.identity_quality(heard).first()
    assert (q.collisions, q.resolved_vessels) == (1, 2)


def test_hulls_heard_equally_often_go_by_the_last_report(spark):
    heard = reports(spark, [(41, 5, HERON), (41, 0, PLOVER), (41, 2, HERON), (41, 6, PLOVER)])
    assert positions.resolve_identity(heard).first().imo == PLOVER


def test_copies_of_a_message_count_once(spark):
    heard = reports(spark, [(41, 9, HERON), (41, 1, PLOVER), (41, 2, PLOVER)])
    copied = heard.where("msg_id = 1")
    for _ in range(2):
        copied = copied.unionByName(copied)
    assert positions.resolve_identity(heard.unionByName(copied)).first().imo == PLOVER


def test_radio_ids_without_a_valid_hull_are_counted(spark):
    heard = reports(spark, [(51, 0, HERON), (52, 0, "8123450"), (53, 0, "BARGE"), (53, 1, None), (54, 0, None), (0, 0, PLOVER)])
    q = positions.identity_quality(heard).first()
    assert (q.dropped, q.collisions, q.invalid_imo_rows) == (3, 0, 2)


def test_placeholder_radio_ids_tie_no_hulls_together(spark):
    heard = reports(spark, [(m, 0, HERON) for m in (0, 111111111, 123456789, 999999999, None)] + [(41, 0, PLOVER)])
    assert [r.mmsi for r in positions.resolve_identity(heard).collect()] == [41]
    assert [r.mmsi for r in positions.clean_vessel_ids(heard).where("mmsi_real").collect()] == [41]


def test_vessel_type_and_bucket(spark):
    df = spark.createDataFrame(
        [(1, T, None, t, None, 1.0, None, i) for i, t in enumerate([70, 89, 69, 90, 80, None])], SCHEMA
    )
    assert sorted(r.vessel_type for r in positions.filter_vessel_type(df).collect()) == [70, 80, 89]
    thinned = positions.thin_positions(reports(spark, [(1, 0, None), (1, 0.05, None), (1, 0.1, None), (1, None, None)]))
    assert sorted((r.bucket, r.msg_id) for r in thinned.collect()) == [(-1, 4), (5680224, 1), (5680225, 3)]


def test_geofence_priority_and_radius(spark):
    fences = spark.createDataFrame(
        [("AAAAA", 10.0, 20.0, 2), ("BBBBB", 10.0, 20.05, 1), ("CCCCC", -10.0, 179.99, 1)],
        "unlocode string, lat double, lon double, fence_priority int",
    )
    nm5 = 5.0 / 3440.065 * 180 / 3.141592653589793
    fixes = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, 10.0, 19.99), (3, 10.0 + nm5 * 0.999, 20.0), (4, 10.0 + nm5 * 1.01, 20.0),
         (5, -10.0, -179.99), (6, 50.0, 50.0)],
        "msg_id long, lat double, lon double",
    )
    got = {r.msg_id: r.unlocode for r in positions.assign_geofence(fixes, fences).collect()}
    # 1 and 2 lie in both fences (B has priority); 3 is just inside A's radius only;
    # 4 is just outside; 5 reaches C across the antimeridian.
    assert got == {1: "BBBBB", 2: "BBBBB", 3: "AAAAA", 4: None, 5: "CCCCC", 6: None}
