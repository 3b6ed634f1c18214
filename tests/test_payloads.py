"""Payload validation and flattening on small hand-made responses.

All payload bodies below are made up for the test.
"""

import datetime as dt
import json

import pytest

from hindcast.schemas import PAYLOADS
from hindcast.sources import payloads as P

PULLED = dt.datetime(2026, 7, 6, 0, 0, tzinfo=dt.timezone.utc)


def record(**over):
    rec = {
        "location": {"location_id": "Tn907", "location_name": "Kampung Ujian"},
        "date": "2031-02-03",
        "morning_forecast": "Mendung",
        "afternoon_forecast": "Hujan lebat",
        "night_forecast": "Berangin",
        "summary_forecast": "Hujan lebat",
        "summary_when": "Malam",
        "min_temp": 19,
        "max_temp": 27,
    }
    for k, v in over.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


def payload_rows():
    good = [record(), record(date="2026-07-07", min_temp="25", max_temp="31")]
    extra = [record(extra_field="x", location={"location_id": "Ds002", "location_name": "Alor", "state": "K"})]
    null_leaf = [record(morning_forecast=None, max_temp=None)]
    missing = [record(), record(summary_when=KeyError)]
    null_loc = [record(location=None)]
    missing_loc_key = [record(location={"location_id": "Ds003"})]
    bad_date = [record(date="2025-11-31")]
    bad_format = [record(date="31/10/2025")]
    rows = [
        (1, "p/1.json", 200, json.dumps(good)),
        (2, "p/2.json", 200, json.dumps(extra)),
        (3, "p/3.json", 200, json.dumps(null_leaf)),
        (4, "p/4.json", 200, json.dumps(missing)),
        (5, "p/5.json", 200, json.dumps(null_loc)),
        (6, "p/6.json", 200, json.dumps(missing_loc_key)),
        (7, "p/7.json", 200, json.dumps(bad_date)),
        (8, "p/8.json", 200, json.dumps(bad_format)),
        (9, "p/9.json", 200, json.dumps(good)[:-7]),
        (10, "p/10.json", 200, "[]"),
        (11, "p/11.json", 503, json.dumps({"status": 503, "message": "busy"})),
        (12, "p/12.json", 200, json.dumps({"status": 200})),
        (13, "p/13.json", 200, json.dumps([record(date=None)])),
    ]
    return [(pid, path, PULLED, PULLED, status, body) for pid, path, status, body in rows]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(payload_rows(), PAYLOADS)


def test_reasons(payloads):
    got = {r["payload_id"]: (r["reason"], r["record_index"]) for r in P.payload_defects(payloads).collect()}
    assert got == {
        4: ("missing_key", 1),
        5: ("null_location", 0),
        6: ("missing_key", 0),
        7: ("invalid_date", 0),
        8: ("invalid_date", 0),
        9: ("unparsable", None),
        11: ("http_status", None),
        12: ("not_array", None),
    }


def test_accepted_rows(payloads):
    assert P.ingest_rows(payloads).count() == 5
    rows = P.accepted_rows(P.assess_payloads(payloads)).collect()
    by_key = {(r["payload_id"], r["record_index"]): r for r in rows}
    assert sorted(by_key) == [(1, 0), (1, 1), (2, 0), (3, 0), (13, 0)]
    first = by_key[(1, 0)]
    assert first["location_name"] == "Kampung Ujian"
    assert first["min_temp"] == 19 and first["max_temp"] == 27
    assert first["ingested_at"] == PULLED.replace(tzinfo=None)
    quoted = by_key[(1, 1)]
    assert (quoted["min_temp"], quoted["max_temp"]) == (25, 31)
    assert by_key[(2, 0)]["location_id"] == "Ds002"
    assert by_key[(13, 0)]["forecast_date"] is None
    assert by_key[(3, 0)]["morning_forecast"] is None and by_key[(3, 0)]["max_temp"] is None


def test_limit_cuts_before_judging(payloads):
    rows = P.limit_records(payloads, 1).collect()
    ids = sorted({r["payload_id"] for r in rows})
    # Payload 4 is rejected for its second record only, so a limit of one accepts it.
    assert ids == [1, 2, 3, 4, 13]
    assert all(r["record_index"] == 0 for r in rows)
    assert P.limit_records(payloads, 0).count() == 0


def test_scan_keeps_text(payloads):
    rows = P.scan_payloads(payloads).where("payload_id = 1").orderBy("record_index").collect()
    assert [r["min_temp"] for r in rows] == ["19", "25"]
    assert rows[0]["date"] == "2031-02-03"
    assert P.scan_payloads(payloads).where("payload_id = 5").first()["location_id"] is None


def test_scan_keeps_numbers_as_written(spark):
    plain = json.dumps([record(min_temp=1, max_temp=2, note='"max_temp": 7.0, "'), record(min_temp=3, max_temp=4)])
    written = plain.replace('"min_temp": 1', '"min_temp" :20.0').replace('"max_temp": 2', '"max_temp":30.50')
    written = written.replace('"min_temp": 3', '"min_temp": -3.0e1')
    broken = [plain.replace('"min_temp": 1', f'"min_temp": {x}') for x in ("20.", "020", "1 2")]
    rows = [(k, f"p/{k}.json", PULLED, PULLED, 200, body) for k, body in enumerate([written, *broken])]
    found = P.scan_payloads(spark.createDataFrame(rows, PAYLOADS)).orderBy("record_index").collect()
    assert [(r["payload_id"], r["min_temp"], r["max_temp"]) for r in found] == [(0, "20.0", "30.50"), (0, "-3.0e1", "4")]


def test_unknown_fields(payloads):
    got = {(r["level"], r["field"]): (r["payloads"], r["records"]) for r in P.unknown_payload_fields(payloads).collect()}
    assert got == {("record", "extra_field"): (1, 1), ("location", "state"): (1, 1)}


def test_missing_fields(payloads):
    got = {(r["payload_id"], r["record_index"]): r["missing"] for r in P.missing_fields(payloads).collect()}
    assert got == {(4, 1): ["summary_when"], (6, 0): ["location.location_name"]}


def test_typed_records_list_invalid_leaves(payloads):
    got = {(r["payload_id"], r["record_index"]): r for r in P.typed_records(payloads).collect()}
    assert got[(7, 0)]["invalid_fields"] == ["date"] and got[(7, 0)]["forecast_date"] is None
    assert got[(1, 1)]["invalid_fields"] == [] and got[(1, 1)]["min_temp"] == 25
    assert (9, 0) not in got


def test_stamps_one_instant_per_pull(payloads):
    got = {r["payload_id"]: (r["records"], r["instants"]) for r in P.pull_stamps(payloads).collect()}
    assert got == {1: (2, 1), 2: (1, 1), 3: (1, 1), 10: (0, 0), 13: (1, 1)}


def test_only_whole_json_bodies_are_accepted(spark):
    one = json.dumps([record()])
    bodies = [one, f" {one}\n", f"{one} trailing", f"{one}{one}", f"{one}]", f"{one},1", "", "null", "[]", json.dumps([record(date="2031-02-03\n")])]
    rows = [(i, f"p/{i}", PULLED, PULLED, 200, b) for i, b in enumerate(bodies)]
    found = P.payload_defects(spark.createDataFrame(rows, PAYLOADS)).collect()
    assert {r["payload_id"]: r["reason"] for r in found} == {
        **dict.fromkeys(range(2, 7), "unparsable"),
        7: "not_array",
        9: "invalid_date",
    }


def test_filters_on_loaded_rows_read_no_record_again(payloads):
    rows = P.ingest_rows(payloads).where("location_id is not null and forecast_date >= to_date(ingested_at)")
    assert rows.count() == 4
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and plan.count("StructField(summary_when,") == 1


def test_only_absent_keys_are_missing(spark):
    nulls = dict.fromkeys(P.RECORD_KEYS) | {"location": dict.fromkeys(P.LOCATION_KEYS)}
    records = [nulls, record(date=KeyError, Date="2031-02-03"), record(location=KeyError), record(location=[]), record(location={}), None, 7, nulls | {"location": 7}]
    rows = [(i, f"p/{i}", PULLED, PULLED, 200, json.dumps([record(), r])) for i, r in enumerate(records)]
    found = P.payload_defects(spark.createDataFrame(rows, PAYLOADS)).collect()
    assert {r["payload_id"]: (r["reason"], r["record_index"]) for r in found} == {
        **dict.fromkeys((1, 2, 4, 5, 6), ("missing_key", 1)),
        3: ("null_location", 1),
        7: ("null_location", 1),
    }
