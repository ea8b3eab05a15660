"""Record splitting and field typing against a character-by-character parser.

The brute-force parser below is written independently of the Spark
expressions (no regular expressions) and runs over every delivered file of
the test tables, dirty rows included.
"""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from conftest import data_dir
from obsflow import jobs

DIGITS = "0123456789"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def csv_fields(line: str):
    """Fields of one CSV record, or None for malformed quoting."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            f = line[i:] if j < 0 else line[i:j]
            if '"' in f:
                return None
            fields.append(f)
            if j < 0:
                return fields
            i = j + 1


def records(content: str):
    lines = []
    for line in content.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line:
            lines.append(line)
    return lines


def _num(s: str, a: int, b: int):
    t = s[a:b]
    return int(t) if t and all(c in DIGITS for c in t) else None


def parse_time(s: str):
    """(epoch microseconds rounded half up, second key) or None."""
    if len(s) < 20 or s[4] != "-" or s[7] != "-" or s[10] != "T" or s[13] != ":" \
            or s[16] != ":":
        return None
    parts = [_num(s, 0, 4), _num(s, 5, 7), _num(s, 8, 10), _num(s, 11, 13), _num(s, 14, 16),
             _num(s, 17, 19)]
    if any(p is None for p in parts):
        return None
    y, mo, d, h, mi, se = parts
    rest, frac = s[19:], ""
    if rest.startswith("."):
        k = 1
        while k < len(rest) and rest[k] in DIGITS:
            k += 1
        frac, rest = rest[1:k], rest[k:]
        if not 1 <= len(frac) <= 9:
            return None
    if rest == "Z":
        off, key_off = 0, "+00:00"
    elif len(rest) == 6 and rest[0] in "+-" and rest[3] == ":" and _num(rest, 1, 3) is not None \
            and _num(rest, 4, 6) is not None:
        off = (_num(rest, 1, 3) * 3600 + _num(rest, 4, 6) * 60) * (-1 if rest[0] == "-" else 1)
        key_off = rest
    else:
        return None
    if h > 23 or mi > 59 or se > 59:
        return None
    try:
        base = dt.datetime(y, mo, d, h, mi, se, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    f9 = frac.ljust(9, "0")
    us = int(f9[:6]) + (1 if int(f9[6:]) >= 500 else 0)
    secs = (base - EPOCH) // dt.timedelta(seconds=1) - off
    return secs * 1_000_000 + us, s[:19] + key_off


def parse_number(s: str):
    """(ok, value) for a decimal float or a spelled-out special value."""
    low = s.lower()
    if low in ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"):
        return True, float(low)
    if low == "nan":
        return True, float("nan")
    i, n = 0, len(s)
    if i < n and s[i] in "+-":
        i += 1
    a = i
    while i < n and s[i] in DIGITS:
        i += 1
    whole = i - a
    frac = 0
    if i < n and s[i] == ".":
        i += 1
        b = i
        while i < n and s[i] in DIGITS:
            i += 1
        frac = i - b
    if whole == 0 and frac == 0:
        return False, None
    if i < n and s[i] in "eE":
        i += 1
        if i < n and s[i] in "+-":
            i += 1
        c = i
        while i < n and s[i] in DIGITS:
            i += 1
        if i == c:
            return False, None
    if i != n:
        return False, None
    v = float(s)
    if math.isinf(v):
        return False, None
    return True, v


def expected(location: str):
    files = pd.read_parquet(os.path.join(location, "delivery_files.parquet"))
    out = {}
    for path, batch, length, content in zip(files["path"], files["batch"], files["length"],
                                            files["content"]):
        name = path[len(batch) + 1:]
        if "/" in name or not name.endswith(".csv") or length <= 0:
            continue
        for row, line in enumerate(records(content)[1:], start=1):
            f = csv_fields(line)
            n = None if f is None else len(f)
            out[(batch, name, row)] = (n, f if n == 3 else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_and_typing_match_bruteforce(spark, scale):
    loc = data_dir(scale)
    want = expected(loc)
    scan = {(r["batch"], r["file"], r["row"]): r for r in
            jobs.scan_observation_csv(spark, loc).collect()}
    assert set(scan) == set(want)
    for k, (n, fields) in want.items():
        r = scan[k]
        assert r["n_fields"] == n, k
        got = None if r["time_raw"] is None else [r["time_raw"], r["value_raw"], r["error_raw"]]
        assert got == fields, k
    times = {(r["batch"], r["file"], r["row"]): r for r in
             jobs.type_time_column(spark, loc).collect()}
    nums = {(r["batch"], r["file"], r["row"]): r for r in
            jobs.type_measure_columns(spark, loc).collect()}
    three = {k: f for k, (n, f) in want.items() if n == 3}
    assert set(times) == set(three) == set(nums)
    for k, f in three.items():
        t = parse_time(f[0])
        r = times[k]
        assert r["time_ok"] == (t is not None), (k, f[0])
        if t is not None:
            got_us = (r["time"].replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(
                microseconds=1)
            assert got_us == t[0], (k, f[0])
            assert r["second_key"] == t[1], (k, f[0])
        for ok_col, v_col, text in (("value_ok", "value", f[1]), ("error_ok", "error", f[2])):
            ok, v = parse_number(text)
            assert nums[k][ok_col] == ok, (k, text)
            if ok and not math.isnan(v):
                assert nums[k][v_col] == v, (k, text)


def expected_verdicts(location: str):
    """First failure per discovered file, computed file by file in Python."""
    from obsflow.functions.geojson import decode_document
    files = pd.read_parquet(os.path.join(location, "delivery_files.parquet"))
    tables = {t: pd.read_parquet(os.path.join(location, f"{t}.parquet"))
              for t in ["obs_type", "obs_method", "type_method", "obs_system", "obs_sample"]}
    tm = tables["type_method"].merge(tables["obs_type"], on="type_pk").merge(
        tables["obs_method"], on="method_pk")
    pairs = set(zip(tm["type_id"], tm["method_id"]))
    sm = tables["obs_sample"].merge(tables["obs_system"], on="system_pk")
    samples = set(zip(sm["system_id"], sm["sample_id"]))
    by_path = dict(zip(files["path"], files["content"]))
    out = {}
    for path, batch, length, content in zip(files["path"], files["batch"], files["length"],
                                            files["content"]):
        name = path[len(batch) + 1:]
        if "/" in name or not name.endswith(".csv") or length <= 0:
            continue
        side = by_path.get(f"{batch}/{name[:-4]}.json")
        out[(batch, name)] = _verdict(content, side, decode_document, pairs, samples)
    return out


def _verdict(content, side, decode, pairs, samples):
    if side is None:
        return "missing_sidecar", None
    d = decode(side)
    if not d["parse_ok"]:
        return "bad_json", None
    if d["geo_type"] != "Point":
        return "not_point", None
    if d["coordinates"] is None or len(d["coordinates"]) != 2:
        return "bad_coordinates", None
    recs = records(content)
    if not recs:
        return "bad_record", None
    fields = [csv_fields(line) for line in recs]
    for i, f in enumerate(fields):
        if f is None or len(f) != 3:
            return "bad_record", i
    keys = []
    for i, f in enumerate(fields[1:], start=1):
        t = parse_time(f[0])
        if t is None:
            return "bad_time", i
        ok, v = parse_number(f[1])
        if not ok:
            return "bad_value", i
        if math.isnan(v):
            return "nan_value", i
        ok, e = parse_number(f[2])
        if not ok:
            return "bad_error", i
        if math.isnan(e):
            return "nan_error", i
        keys.append(t[1])
    if len(keys) != len(set(keys)):
        return "duplicate_time", None
    if (d["type_id"], d["method_id"]) not in pairs:
        return "unknown_type_method", None
    system = d["system_id"] or "none"
    sample = d["sample_id"] or "none"
    if (system, sample) not in samples:
        return "unknown_sample", None
    return None, None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_match_bruteforce(spark, scale):
    loc = data_dir(scale)
    want = expected_verdicts(loc)
    got = {(r["batch"], r["file"]): (r["code"], r["row"], r["ok"])
           for r in jobs.validate_dry_run(spark, loc).collect()}
    assert set(got) == set(want)
    for k, (code, row) in want.items():
        assert got[k] == (code, row, code is None), k


def _bruteforce_load(location: str, mode: str):
    """The observation table after a load, file by file, as sets of allowed values."""
    from obsflow.functions.geojson import decode_document
    files = pd.read_parquet(os.path.join(location, "delivery_files.parquet"))
    verdict = expected_verdicts(location)
    by_path = dict(zip(files["path"], files["content"]))
    stored = pd.read_parquet(os.path.join(location, "observation.parquet"))
    table = {}
    for r in stored.itertuples(index=False):
        t = pd.Timestamp(r.time).value // 1000
        key = (r.site_id, r.type_id, r.method_id, r.system_id, r.sample_id, t)
        table.setdefault(key, set()).add((r.value, r.error))
    batches = {}
    for (batch, name), (code, _) in verdict.items():
        batches.setdefault(batch, []).append((name, code))
    for batch in sorted(batches):
        entries = sorted(batches[batch])
        if any(code == "missing_sidecar" for _, code in entries):
            continue
        for name, code in entries:
            if code is not None:
                break
            d = decode_document(by_path[f"{batch}/{name[:-4]}.json"])
            ids = (d["site_id"], d["type_id"], d["method_id"], d["system_id"] or "none",
                   d["sample_id"] or "none")
            rows = []
            for line in records(by_path[f"{batch}/{name}"])[1:]:
                f = csv_fields(line)
                us, _ = parse_time(f[0])
                whole = _whole_second(f[0])
                rows.append((us, whole, parse_number(f[1])[1], parse_number(f[2])[1]))
            if mode == "sync":
                seconds = [w for _, w, _, _ in rows]
                finite = all(math.isfinite(v) and math.isfinite(e) for _, _, v, e in rows)
                if not rows or not finite or len(set(seconds)) != len(seconds):
                    break
                table = {k: v for k, v in table.items() if k[:2] != ids[:2]}
                for _, w, v, e in rows:
                    table[ids + (w * 1_000_000,)] = {(float("%f" % v), float("%f" % e))}
            else:
                for us, _, v, e in rows:
                    table[ids + (us,)] = {(v, e)}
    return table


def _whole_second(text: str) -> int:
    """Epoch second of the written instant, before any rounding."""
    us, _ = parse_time(text)
    frac = text[20:len(text) - (1 if text.endswith("Z") else 6)] if text[19:20] == "." else ""
    f9 = frac.ljust(9, "0")
    rounded_up = 1 if frac and int(f9[6:]) >= 500 else 0
    return (us - int(f9[:6] or 0) - rounded_up) // 1_000_000


@pytest.mark.parametrize("mode", ["upsert", "sync"])
def test_loads_match_bruteforce(spark, mode):
    loc = data_dir("sf0.001")
    want = _bruteforce_load(loc, mode)
    job = jobs.load_upsert if mode == "upsert" else jobs.load_sync
    got = {}
    for r in job(spark, loc).collect():
        t = (r["time"].replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
        key = (r["site_id"], r["type_id"], r["method_id"], r["system_id"], r["sample_id"], t)
        assert key not in got, key
        got[key] = (r["value"], r["error"])
    assert set(got) == set(want)
    for k, v in got.items():
        assert v in want[k], (k, v, want[k])
