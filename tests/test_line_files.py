"""Folders of files: bytes, line numbers and splits, on files written by the test."""

from __future__ import annotations

import random

import pytest

from carrack.plans import comtrade_jobs


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_folder_becomes_one_typed_table(spark, tmp_path, small_splits):
    folder = tmp_path / "in"
    folder.mkdir()
    files = {
        "USA_M_202101-0_HS4.csv": "qty,cmdCode,partnerDesc,primaryValue\n1,0101,\"Côte, d'Ivoire\",5.5,extra\n-1,0102,x,1\n,0103,y,2\n".encode(),
        "CHN_X_202202_HS4.csv": b"partnerDesc,period,qty\nM\xe9xico,202202,7\n",
        "USA_X_202101_HS4.csv": b"cmdCode,primaryValue\n0101,3\n",
        "USA_M_202103_HS4.csv": b"cmdCode,qty\n",
        "USA_2021_final-0.csv": b"cmdCode,qty\n0101,3\n",
        "notes.csv": b"qty\n1\n",
    }
    for name, raw in files.items():
        (folder / name).write_bytes(raw)
    merged, skipped = comtrade_jobs.ingest_folder(spark, str(folder), str(tmp_path / "out"))
    rows = {(r.file_name[:5], r.line_no): (r.cmdCode, r.partnerDesc, r.qty, r.primaryValue, r.period) for r in merged.collect()}
    assert rows == {("USA_M", 1): ("0101", "Côte, d'Ivoire", 1.0, 5.5, None), ("CHN_X", 1): (None, "México", 7.0, None, 202202)}
    assert {r.file_name: r.reason for r in skipped.collect()} == {
        "USA_X_202101_HS4.csv": "no qty column", "USA_2021_final-0.csv": "derived output of an earlier run",
        "notes.csv": "not a monthly file by its name"}
    assert {name: (folder / name).read_bytes() for name in files} == files
    assert sorted(p.name for p in (tmp_path / "out" / "comtrade_files").glob("reporter=*"))[-1] == "reporter=USA"
