"""Statistics-office file parsing checked against a plain-Python reading of
the same landed lines with the standard ``csv`` module."""

from __future__ import annotations

import csv
import math
import re

import pandas as pd
import pytest

from carrack.operators import comtrade
from carrack.plans import comtrade_jobs as cj

MONTHLY = re.compile(r"^[A-Z]{3}_[MX]_[0-9]{6}.*_HS4\.csv$")
COLUMNS = ["reporterISO", "flowCode", "flowDesc", "refYear", "period", "partnerISO",
           "partnerDesc", "cmdCode", "cmdDesc", "qty", "primaryValue"]
TYPES = {"refYear": "int", "period": "int", "qty": "double", "primaryValue": "double"}


def _files(data_dir):
    lines = pd.read_parquet(f"{data_dir}/comtrade_lines.parquet")
    out = {}
    for name, grp in lines.groupby("file_name"):
        raws = dict(zip(grp["line_no"], grp["raw"]))
        try:
            for r in raws.values():
                bytes(r).decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        parsed = {no: next(csv.reader([bytes(r).decode(enc)])) if len(r) else [""] for no, r in raws.items()}
        out[name] = (enc, parsed)
    return out


def _num(text, kind):
    if text is None:
        return None
    try:
        v = float(text)
    except ValueError:
        return None
    if kind == "int":
        return int(v) if v == int(v) and "." not in text and "e" not in text.lower() else None
    return v


def _merge(files, reporters, years):
    rows = []
    for name, (enc, parsed) in files.items():
        if "_final" in name or "_Additional" in name or not MONTHLY.match(name):
            continue
        if name[:3] not in reporters or int(name[6:10]) not in years:
            continue
        header = parsed.get(0)
        if header is None or "qty" not in header:
            continue
        for no, fields in parsed.items():
            if no == 0:
                continue
            rec = {"file_name": name, "line_no": no}
            for col in COLUMNS:
                i = header.index(col) if col in header else None
                text = fields[i] if i is not None and i < len(fields) and fields[i] != "" else None
                rec[col] = _num(text, TYPES[col]) if col in TYPES else text
            q = rec["qty"]
            if q is not None and not math.isnan(q) and q >= 0:
                rows.append(rec)
    return pd.DataFrame(rows, columns=["file_name", "line_no", *COLUMNS])


@pytest.fixture(scope="module")
def files_odd(data_root):
    return _files(f"{data_root}/odd")


def _as_map(df, cols):
    out = {}
    for rec in df[cols].itertuples(index=False):
        out[(rec[0], int(rec[1]))] = tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in rec[2:])
    return out


@pytest.mark.parametrize("reporters", [("USA",), ("USA", "CHN")])
def test_merge_matches_csv_module(spark, data_root, files_odd, reporters):
    data_dir = f"{data_root}/odd"
    years = (2021, 2022, 2025)
    expected = _merge(files_odd, reporters, years)
    got = cj.merged_lines(spark, data_dir, reporters, years).toPandas()
    cols = ["file_name", "line_no", *COLUMNS]
    e, g = _as_map(expected, cols), _as_map(got, cols)
    assert len(e) > 0 and set(e) == set(g)
    bad = [k for k in e if any(
        (a is None) != (b is None) or (a is not None and (a != b if not isinstance(a, float) else not math.isclose(a, b)))
        for a, b in zip(e[k], g[k]))]
    assert not bad, [(k, e[k], g[k]) for k in bad[:3]]


def test_inventory_matches_csv_module(spark, data_root, files_odd):
    inv = cj.comtrade_file_inventory(spark, f"{data_root}/odd").toPandas().set_index("file_name")
    assert set(inv.index) == set(files_odd)
    for name, (enc, parsed) in files_odd.items():
        row = inv.loc[name]
        assert row["encoding"] == ("UTF-8" if enc == "utf-8" else "ISO-8859-1")
        assert row["header_fields"] == len(parsed[0])
        widths = [len(f) for no, f in parsed.items() if no > 0]
        assert row["data_lines"] == len(widths)
        assert (row["max_data_fields"] != row["max_data_fields"] and not widths) or row["max_data_fields"] == max(widths)
        assert bool(row["has_qty"]) == ("qty" in parsed[0])


def test_ragged_headers_get_placeholders(spark, data_root, files_odd):
    fixed = cj.ragged_header_fix(spark, f"{data_root}/odd").toPandas().set_index("file_name")
    for name, (enc, parsed) in files_odd.items():
        width = max((len(f) for no, f in parsed.items() if no > 0), default=0)
        if width > len(parsed[0]):
            names = list(fixed.loc[name, "column_names"])
            assert names[:len(parsed[0])] == parsed[0]
            assert names[len(parsed[0]):] == [f"unnamed_col_{i}" for i in range(width - len(parsed[0]))]
        else:
            assert name not in fixed.index


def test_combined_extract_names_shift_by_one(spark, data_root, files_odd, tmp_path):
    got = cj.repair_combined_extract(spark, f"{data_root}/odd", str(tmp_path)).toPandas()
    expected = []
    for name, (enc, parsed) in files_odd.items():
        if "_combined" not in name:
            continue
        names = parsed[0][1:] + ["unnamed_extra_col"]
        for no, fields in parsed.items():
            if no == 0:
                continue
            rec = dict(zip(names, fields))
            q = _num(rec.get("qty") or None, "double")
            if "qty" not in names or (q is not None and not math.isnan(q) and q > 200):
                expected.append((name, no))
    assert sorted(expected) == sorted(zip(got["file_name"], got["line_no"].astype(int)))


def test_line_validation_agrees_with_merge(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    checked = cj.comtrade_line_validation(spark, data_dir).toPandas()
    merged = cj.merged_lines(spark, data_dir, ("USA", "CHN")).toPandas()
    kept = set(zip(merged["file_name"], merged["line_no"]))
    flagged = checked[checked["merged"]]
    in_years = flagged[flagged["file_name"].str[6:10].isin(["2021", "2022", "2025"])]
    assert set(zip(in_years["file_name"], in_years["line_no"])) == kept
    assert checked.loc[checked["reason"] == "qty_negative", "merged"].eq(False).all()


def test_normalize_fails_naming_missing_columns(spark, data_root):
    from carrack.operators import comtrade
    merged = cj.merged_lines(spark, f"{data_root}/sf0.001", ("USA",)).drop("qty", "cmdCode")
    with pytest.raises(ValueError, match="cmdCode, qty"):
        comtrade.normalize_merged(merged)


def test_only_the_wanted_fields_of_a_line_are_kept(spark):
    lines = spark.createDataFrame([("a.csv", 1, b'x,"1,""5""",,9'), ("a.csv", 2, b"x")], "file_name string, line_no int, raw binary")
    files = spark.createDataFrame([("a.csv", True, ["k", "v", "qty"])], "file_name string, utf8 boolean, names array<string>")
    rows = comtrade.parse_data_lines(lines, files, ["v", "none", "k", "qty"]).orderBy("line_no").collect()
    assert [(r.fields, r.n_fields, r.header_fields, r.has_qty) for r in rows] == [
        (['1,"5"', None, "x", None], 4, 3, True), ([None, None, "x", None], 1, 3, True)]
