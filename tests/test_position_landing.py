"""Landing the monitored-port slice day by day."""

import datetime as dt
import struct

import pytest

from quayside.plans import jobs
from quayside.sources.schemas import SOURCE_SCHEMAS


def report(number, day, minute, lon, lat, vessel_type=70):
    time = dt.datetime(2024, 5, day, 12, minute)
    return (7, time, None, vessel_type, None, 0.0, bytearray(struct.pack("<BIdd", 1, 1, lon, lat)), number)


@pytest.fixture
def root(spark, scratch):
    box = [("XX AAA", "A", "XX", None, None, 10.0, 11.0, 50.0, 51.0, 1, 1)]
    spark.createDataFrame(box, SOURCE_SCHEMAS["port_index"]).write.parquet(f"{scratch}/port_index.parquet")
    return scratch


def add_file(spark, root, rows):
    reports = spark.createDataFrame(rows, SOURCE_SCHEMAS["ais_positions"])
    reports.coalesce(1).write.mode("append").parquet(f"{root}/ais_positions.parquet")


def test_slice_keeps_first_report_per_bucket_inside_the_box(spark, root, scratch):
    add_file(spark, root, [
        report(2, 1, 1, 10.0, 51.0), report(1, 1, 4, 10.5, 50.5), report(3, 1, 5, 11.0, 50.0),
        report(4, 1, 10, 11.1, 50.0), report(5, 1, 15, 10.5, 50.5, vessel_type=60), report(6, 1, 20, 10.5, 50.5, 89),
    ])
    landed = jobs.land_position_slice_job(spark, root, target=f"{scratch}/slice").collect()
    assert sorted((r.msg_id, r.unlocode, str(r.dt)) for r in landed) == [
        (1, "XXAAA", "2024-05-01"), (3, "XXAAA", "2024-05-01"), (6, "XXAAA", "2024-05-01")
    ]


def test_rerun_reads_only_files_with_new_days(spark, root, scratch):
    target = f"{scratch}/slice"

    def land():
        return tuple(jobs.land_position_slice_report(spark, root, target=target).first())

    add_file(spark, root, [report(1, 1, 0, 10.5, 50.5), report(2, 2, 0, 10.5, 50.5)])
    assert land() == (2, 0)
    assert land() == (0, 2)
    first = set(spark.read.parquet(f"{root}/ais_positions.parquet").inputFiles())
    # The new file brings a new day, and one more report of a day that is there already.
    add_file(spark, root, [report(3, 2, 30, 10.5, 50.5), report(4, 3, 0, 10.5, 50.5)])
    fixes, _ = jobs.missing_position_days(spark, root, target)
    assert len(fixes.inputFiles()) == 1 and not first & set(fixes.inputFiles())
    assert land() == (1, 2)
    landed = jobs.land_position_slice_job(spark, root, target=target)
    assert sorted(r.msg_id for r in landed.collect()) == [1, 2, 4]


def test_reversed_range_is_refused(spark, root, scratch):
    add_file(spark, root, [report(1, 1, 0, 10.5, 50.5)])
    with pytest.raises(ValueError):
        jobs.land_position_slice_report(spark, root, "2024-05-02", "2024-05-01", f"{scratch}/slice")
