import datetime as dt
import json

import pytest

from quayside.operators import priors

PULLED = dt.datetime(2024, 4, 2, 6)


def payloads(spark, rows):
    return spark.createDataFrame(rows, "source string, page int, pulled_at timestamp_ntz, payload string")


def score(code, value, year="2022"):
    """A logistics-score record made up for the test."""
    return {"countryiso3code": code, "country": {"value": f"Country {code}"}, "value": value, "date": year}


def test_country_scores_take_the_last_usable_record(spark):
    records = [score("XKA", 2.5), score("", 2.9), score("XKB", 3.1), score("XKA", 2.75), score("XKC", None), score("XKB", None)]
    page = json.dumps([{"page": 1, "pages": 1, "total": len(records)}, records])
    got = {r.iso3: r.lpi for r in priors.country_scores(payloads(spark, [("lpi", 1, PULLED, page)])).collect()}
    assert got == {"XKA": 2.75, "XKB": 3.1}


def test_delay_falls_with_the_logistics_score(spark):
    scores = spark.createDataFrame([("XKA", 4.0), ("XKB", 3.0), ("XKC", 2.5)], "iso3 string, lpi double")
    got = [r.median_delay_hours for r in priors.delay_baseline(scores).orderBy("iso3").collect()]
    assert got == pytest.approx([0.0, 48.0, 72.0])


def test_connectivity_latest_period_and_payload_checks(spark):
    p1 = {"count": 5, "value": [
        {"REF_AREA": "AAA", "TIME_PERIOD": "2023-Q4", "OBS_VALUE": "10"},
        {"REF_AREA": "AAA", "TIME_PERIOD": "2024-Q1", "OBS_VALUE": "n/a"},
        {"REF_AREA": "AAA", "TIME_PERIOD": "2023-Q4", "OBS_VALUE": " 12.5 "},
    ]}
    p2 = {"count": 5, "value": [{"REF_AREA": "BBB", "TIME_PERIOD": "2024-Q1", "OBS_VALUE": "7"}]}
    df = payloads(spark, [("lsci", 1, PULLED, json.dumps(p1)), ("lsci", 2, PULLED, json.dumps(p2)), ("lsci", 3, PULLED, '{"count": 5, "va')])
    got = {r.iso3: (r.period, r.lsci) for r in priors.latest_connectivity(df).collect()}
    assert got == {"AAA": ("2023-Q4", 12.5), "BBB": ("2024-Q1", 7.0)}
    checks = {r.page: (r.items, r.problem) for r in priors.check_payloads(df).collect()}
    assert checks == {1: (3, "short"), 2: (1, "short"), 3: (None, "malformed")}


def test_trade_matrix_is_symmetric_max(spark):
    countries = spark.createDataFrame([("AAA", 1), ("BBB", 2), ("CCC", 3)], "iso3 string, m49 int")
    data = {"data": [
        {"reporterCode": 1, "partnerCode": 2, "primaryValue": 5.0},
        {"reporterCode": 2, "partnerCode": 1, "primaryValue": 9.0},
        {"reporterCode": 1, "partnerCode": 3, "primaryValue": -5.0},
        {"reporterCode": 1, "partnerCode": 99, "primaryValue": 5.0},
        {"reporterCode": 3, "partnerCode": 3, "primaryValue": 5.0},
    ]}
    got = {(r.origin_iso3, r.dest_iso3): r.trade_value for r in priors.trade_matrix(payloads(spark, [("trade", 1, PULLED, json.dumps(data))]), countries).collect()}
    assert got == {("AAA", "BBB"): 9.0, ("BBB", "AAA"): 9.0}
