"""Submission format rules on made-up lines."""

from __future__ import annotations

from carrack.operators import submissions as sub

# Made-up submission lines, one per rule, in rule order.
LINES = [
    ("f", 1, "USA", "CAN", "0101", "Export", "12.5", None),
    ("f", 2, "usa", "CAN", "0101", "Export", "1", "country1"),
    ("f", 3, "USA", " CA", "0101", "Export", "1", "country2"),
    ("f", 4, "USA", "CAN", "101", "Export", "1", "product"),
    ("f", 5, "USA", "CAN", "010101", "Import", "1", "product"),
    ("f", 6, "USA", "CAN", "0101", "Exports", "1", "flow"),
    ("f", 7, "USA", "CAN", "0101", "Import", "-1", "value"),
    ("f", 8, "USA", "CAN", "0101", "Import", "abc", "value"),
    ("f", 9, "USA", "CAN", "0101", "Import", "", "value"),
    ("f", 10, "USA", "CAN", "0101", "Import", "1e3", None),
    ("f", 11, "USA", "CAN", "0101", "Import", None, "value"),
    ("f", 12, None, "CAN", "0101", "Import", "1", "country1"),
    ("f", 13, "USA", "CAN", "0101", "Import", "3.", "value"),
]


def test_first_broken_rule(spark):
    df = spark.createDataFrame([r[:7] for r in LINES],
                               "entry_file string, line_no int, Country1 string, Country2 string, "
                               "ProductCode string, TradeFlow string, Value string")
    got = {r.line_no: (r.valid, r.reason) for r in sub.validate_lines(df).collect()}
    for r in LINES:
        assert got[r[1]] == (r[7] is None, r[7]), r


def test_scoring_counts_matches_and_repeats(spark):
    df = spark.createDataFrame(
        [("f", 1, "USA", "CAN", "0101", "Export", "110"), ("f", 2, "USA", "CAN", "0101", "Export", "999"),
         ("f", 3, "USA", "MEX", "0101", "Export", "5"), ("f", 4, "bad", "MEX", "0101", "Export", "5")],
        "entry_file string, line_no int, Country1 string, Country2 string, ProductCode string, TradeFlow string, Value string")
    truth = spark.createDataFrame([("USA", "CAN", "0101", "Export", 100.0)],
                                  "Country1 string, Country2 string, ProductCode string, TradeFlow string, actual double")
    row = sub.score(sub.validate_lines(df), truth).first()
    assert row.n_scored == 1 and row.n_unmatched == 1 and row.n_invalid == 1
    assert abs(row.smape - 100 * 2 * 10 / (210 + 1e-8)) < 1e-9
