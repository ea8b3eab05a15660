"""File checks and verdicts on small made-up deliveries."""

import datetime as dt

from conftest import data_dir
from deliveries import VALID_CSV, listing, sidecar, store_with
from obsflow.operators import checks
from obsflow.plans.load import Delivery


def _replace_line(csv: str, n: int, line: str) -> str:
    lines = csv.split("\n")
    lines[n] = line
    return "\n".join(lines)


FAULTS = {
    # name: (csv, expected code, expected row)
    "dt": (_replace_line(VALID_CSV, 2, "15-07-02T00:00:00.000000Z,-1.41,1.28"), "bad_time", 2),
    "v": (_replace_line(VALID_CSV, 2, "2015-07-02T00:00:00.000000Z,-1.4x1,1.28"), "bad_value", 2),
    "e": (_replace_line(VALID_CSV, 3, "2015-07-03T00:00:00.000000Z,1.2,x"), "bad_error", 3),
    "col": (_replace_line(VALID_CSV, 3, "2015-07-03T00:00:00.000000Z,1.2"), "bad_record", 3),
    "nan": (_replace_line(VALID_CSV, 4, "2015-07-04T00:00:00.000000Z,-0.0,nan"), "nan_error", 4),
    "nanv": (_replace_line(VALID_CSV, 1, "2015-07-01T00:00:00Z,NaN,1"), "nan_value", 1),
    "dups": (VALID_CSV + "2015-07-07T00:00:00.000000Z,0.5,1.1\n", "duplicate_time", None),
    "order": (_replace_line(_replace_line(VALID_CSV, 2, "2015-07-02T00:00:00Z,x,1"), 5,
                            "a,b,c,d"), "bad_record", 5),
    "header2": ("time,value\n2015-07-01T00:00:00Z,1,1\n", "bad_record", 0),
    "blank": ("\n\r\n\n", "bad_record", None),
    "quote": ('time,value,error\n2015-07-01T00:00:00Z,"1,5",1\n', "bad_value", 1),
    "bare": ('time,value,error\n2015-07-01T00:00:00Z,1"5,1\n', "bad_record", 1),
    "pad": ("time,value,error\n2015-07-01T00:00:00Z, 1.5,1\n", "bad_value", 1),
    "suffix": ("time,value,error\n2015-07-01T00:00:00Z,1.5d,1\n", "bad_value", 1),
    "overflow": ("time,value,error\n2015-07-01T00:00:00Z,1e999,1\n", "bad_value", 1),
    "nooffset": ("time,value,error\n2015-07-01T00:00:00,1,1\n", "bad_time", 1),
    "space": ("time,value,error\n2015-07-01 00:00:00Z,1,1\n", "bad_time", 1),
    "feb30": ("time,value,error\n2015-02-30T00:00:00Z,1,1\n", "bad_time", 1),
    "lower_t": ("time,value,error\n2015-07-01t00:00:00Z,1,1\n", "bad_time", 1),
    "same_second": ("time,value,error\n2015-07-01T00:00:00.1Z,1,1\n"
                    "2015-07-01T00:00:00.9+00:00,2,1\n", "duplicate_time", None),
}

PASSING = {
    "valid": VALID_CSV,
    "header_only": "time,value,error\n",
    "crlf": "time,value,error\r\n\r\n2015-07-01T00:00:00Z,1,1\r\n2015-07-02T00:00:00Z,2,2",
    "inf": "time,value,error\n2015-07-01T00:00:00Z,+Inf,-1\n2015-07-02T00:00:00Z,-infinity,1\n",
    "two_offsets": "time,value,error\n2015-07-01T12:00:00+12:00,1,1\n2015-07-01T00:00:00Z,2,1\n",
    "nine_digits": "time,value,error\n2015-07-01T00:00:00.123456789Z,1,1\n",
    "quoted": 'time,value,error\n"2015-07-01T00:00:00Z","1.5","2"\n',
}


def _delivery(spark, files, catalogue=True):
    return Delivery(listing(spark, files), store_with(spark, data_dir("sf0.001"))
                    if catalogue else None)


def _codes(d, local=False):
    v = d.verdict_local if local else d.verdict
    return {r["file"]: (r["code"], r["row"]) for r in v.collect()}


def test_each_fault_gives_its_code_and_row(spark):
    files = {}
    for name, (csv, _, _) in FAULTS.items():
        files[f"b/{name}.csv"] = csv
        files[f"b/{name}.json"] = sidecar()
    for name, csv in PASSING.items():
        files[f"b/{name}.csv"] = csv
        files[f"b/{name}.json"] = sidecar()
    got = _codes(_delivery(spark, files), local=True)
    for name, (_, code, row) in FAULTS.items():
        assert got[f"{name}.csv"] == (code, row), name
    for name in PASSING:
        assert got[f"{name}.csv"] == (None, None), name


def test_sidecar_faults_and_defaults(spark):
    docs = {
        "ok": sidecar(),
        "line": sidecar(geo="LineString"),
        "lower": sidecar(geo="point"),
        "three": sidecar(coords="[1, 2, 3]"),
        "one": sidecar(coords="[1]"),
        "numeric_site": sidecar().replace('"siteID": "TST1"', '"siteID": 12'),
        "string_height": sidecar().replace('"height": 12.5', '"height": "12.5"'),
        "truncated": sidecar()[:40],
        "trailing": sidecar() + " extra",
        "mixed_case": sidecar().replace('"siteID"', '"SiteId"').replace('"typeID"', '"TYPEID"'),
        "no_height": sidecar().replace('"height": 12.5, ', ''),
        "with_sample": sidecar(extra=', "systemID": "lab-north", "sampleID": "A1"'),
        "empty_sample": sidecar(extra=', "systemID": "", "sampleID": ""'),
    }
    files = {}
    for n, doc in docs.items():
        files[f"b/{n}.csv"] = VALID_CSV
        files[f"b/{n}.json"] = doc
    d = _delivery(spark, files, catalogue=False)
    got = _codes(d, local=True)
    assert got["ok.csv"] == (None, None)
    assert got["line.csv"][0] == "not_point"
    assert got["lower.csv"][0] == "not_point"
    assert got["three.csv"][0] == "bad_coordinates"
    assert got["one.csv"][0] == "bad_coordinates"
    assert got["numeric_site.csv"][0] == "bad_json"
    assert got["string_height.csv"][0] == "bad_json"
    assert got["truncated.csv"][0] == "bad_json"
    assert got["trailing.csv"][0] == "bad_json"
    assert got["mixed_case.csv"] == (None, None)
    side = {r["stem"]: r for r in d.sidecars.collect()}
    assert side["mixed_case"]["site_id"] == "TST1" and side["mixed_case"]["type_id"] == "e"
    assert side["no_height"]["height"] == 0.0
    assert (side["ok"]["system_id"], side["ok"]["sample_id"]) == ("none", "none")
    assert (side["empty_sample"]["system_id"], side["empty_sample"]["sample_id"]) == ("none", "none")
    assert (side["with_sample"]["system_id"], side["with_sample"]["sample_id"]) == ("lab-north", "A1")
    assert side["ok"]["coordinates"] == [175.5, -39.3]


def test_catalogue_checks(spark):
    files = {
        "b/a.csv": VALID_CSV, "b/a.json": sidecar(type_id="e", method="thermistor"),
        "b/b.csv": VALID_CSV, "b/b.json": sidecar(extra=', "systemID": "lab-south", "sampleID": "A1"'),
        "b/c.csv": VALID_CSV, "b/c.json": sidecar(extra=', "systemID": "lab-north", "sampleID": "A5"'),
        "b/d.csv": VALID_CSV, "b/d.json": sidecar(type_id="E"),
    }
    d = _delivery(spark, files)
    got = _codes(d)
    assert got["a.csv"][0] == "unknown_type_method"
    assert got["b.csv"][0] == "unknown_sample"
    assert got["c.csv"] == (None, None)   # A5 exists under the second lab-north row
    assert got["d.csv"][0] == "unknown_type_method"
    assert _codes(d, local=True)["a.csv"] == (None, None)


def test_discovery_and_missing_sidecar(spark):
    files = {
        "b1/x.csv": VALID_CSV, "b1/x.json": sidecar(), "b1/y.csv": VALID_CSV,
        "b1/orphan.json": sidecar(), "b1/z.CSV": VALID_CSV, "b1/old/w.csv": VALID_CSV,
        "b1/README.txt": "notes", "b1/empty.csv": "",
        "b2/a b.csv": VALID_CSV, "b2/a b.json": sidecar(),
    }
    d = _delivery(spark, files)
    status = {(r["batch"], r["file"]): r["status"] for r in d.status("upsert").collect()}
    assert status == {("b1", "x.csv"): "blocked", ("b1", "y.csv"): "blocked",
                      ("b2", "a b.csv"): "applied"}


def test_stop_at_first_failure(spark):
    files = {}
    for n, csv in [("a", VALID_CSV), ("b", FAULTS["v"][0]), ("c", VALID_CSV)]:
        files[f"b/{n}.csv"] = csv
        files[f"b/{n}.json"] = sidecar(type_id="e")
    d = _delivery(spark, files)
    status = {r["file"]: r["status"] for r in d.status("upsert").collect()}
    assert status == {"a.csv": "applied", "b.csv": "failed", "c.csv": "skipped"}


def test_typed_times_round_and_keys(spark):
    csv = ("t,v,e\n2024-01-01T00:00:00.9999995Z,1,1\n2024-01-01T12:00:00.0000004+12:00,1,1\n"
           "2024-01-01T00:00:01.1234565-01:30,1,1\n")
    d = _delivery(spark, {"b/a.csv": csv, "b/a.json": sidecar()}, catalogue=False)
    rows = {r["row"]: r for r in checks.typed_records(d.units).collect()}
    utc = dt.timezone.utc
    assert rows[1]["time"].astimezone(utc) == dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=utc)
    assert rows[1]["second_key"] == "2024-01-01T00:00:00+00:00"
    assert rows[2]["time"].astimezone(utc) == dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=utc)
    assert rows[3]["time"].astimezone(utc) == dt.datetime(2024, 1, 1, 1, 30, 1, 123457, tzinfo=utc)
    assert rows[3]["second_key"] == "2024-01-01T00:00:01-01:30"


def test_write_time_faults(spark):
    files = {
        "b/empty.csv": "t,v,e\n", "b/empty.json": sidecar(),
        "b/inf.csv": "t,v,e\n2015-07-01T00:00:00Z,inf,1\n", "b/inf.json": sidecar(),
        "b/two.csv": "t,v,e\n2015-07-01T12:00:00+12:00,1,1\n2015-07-01T00:00:00Z,2,1\n",
        "b/two.json": sidecar(),
        "b/ok.csv": VALID_CSV, "b/ok.json": sidecar(),
    }
    d = _delivery(spark, files)
    got = {r["file"]: r["code"] for r in d.write_faults.collect()}
    assert got == {"empty.csv": "empty_sync", "inf.csv": "non_finite", "two.csv": "key_collision"}
