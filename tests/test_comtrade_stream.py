"""The continuous merge of statistics-office files, batch by batch."""

from __future__ import annotations

from carrack.operators import comtrade
from carrack.sources.tables import COMTRADE_LINES
from carrack.streaming import comtrade_ingest

NAME = "USA_X_202101-000_HS4.csv"
# Made up for the test: the header lands second, a line that is not UTF-8 fourth, and one line twice.
BATCHES = [[(1, "Perú,5,1".encode())], [(0, b"partnerDesc,qty,primaryValue"), (2, b"Chile,6,2")],
           [(3, b"Cuba,7,3"), (2, b"Chile,6,2")], [(4, "Curaçao,8,4".encode("latin-1"))], [(5, b"Fiji,9,5")]]


def test_lines_are_parsed_again_only_when_their_file_reads_differently(spark, tmp_path, monkeypatch):
    parsed = []
    merge = comtrade.merge_files
    monkeypatch.setattr(comtrade, "merge_files", lambda lines, files, *columns: (
        parsed.append(sorted(r.line_no for r in lines.select("line_no").collect())), merge(lines, files, *columns))[1])
    process = comtrade_ingest._process_batch(spark, str(tmp_path / "staged"), str(tmp_path / "merged"), ("USA",), (2021,))
    tables = [spark.createDataFrame([(NAME, *line) for line in batch], COMTRADE_LINES) for batch in BATCHES]
    for number, table in enumerate(tables):
        process(table, number)
    process(tables[-1], len(tables) - 1)  # replayed after a restart
    assert parsed == [[1], [0, 1, 2], [2, 3], [0, 1, 2, 2, 3, 4], [5], [5]]

    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    expected = comtrade.merge_monthly(whole.distinct(), ("USA",), (2021,)).collect()
    rows = comtrade_ingest.read_merged(spark, str(tmp_path)).collect()
    assert len(rows) == 5 and sorted(rows) == sorted(expected, key=tuple)
