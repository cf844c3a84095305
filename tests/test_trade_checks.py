"""Trade checks on small hand-worked tables."""

from __future__ import annotations

from carrack.operators import trade_checks
from carrack.plans import final_jobs

SUMMED = "reporter string, month_id int, trade_flow_name string, country_id string, product_id_hs4 string, trade_value double"


def test_medians_of_even_odd_and_tied_groups(spark):
    groups = {"even": [1.0, 9.0, 2.0, 4.0], "odd": [5.0, -3.0, 0.5], "ties": [2.0] * 5 + [7.0], "near": [1.001, 1.002]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = {r.g: (r.n, r.median) for r in trade_checks.grouped_median(rows, ["g"], "v").collect()}
    assert found == {"even": (4, 3.0), "odd": (3, 0.5), "ties": (6, 2.0), "near": (2, (1.001 + 1.002) / 2)}


def test_shares_move_between_partners(spark):
    rows = [("USA", 202401, "Exports", "CAN", "0101", 30.0), ("USA", 202402, "Exports", "MEX", "0101", 10.0),
            ("USA", 202501, "Exports", "CAN", "0101", 5.0), ("USA", 202501, "Exports", "FRA", "0101", 5.0),
            ("USA", 202312, "Exports", "DEU", "0101", 99.0), ("USA", 202401, "Imports", "CAN", "0101", None)]
    found = trade_checks.market_share_shift(spark.createDataFrame(rows, SUMMED), (202401, 202410), (202501, 202510))
    shares = {(r.trade_flow_name, r.country_id): (r.share_before, r.share_after, r.moved_share) for r in found.collect()}
    assert shares == {("Exports", "CAN"): (0.75, 0.5, 0.5), ("Exports", "MEX"): (0.25, 0.0, 0.5),
                      ("Exports", "FRA"): (0.0, 0.5, 0.5), ("Imports", "CAN"): (None, None, None)}


def test_differences_count_products_of_one_side_only(spark):
    finished = [("USA", 202401, "Exports", "CAN", "0101", 10.0), ("USA", 202401, "Exports", "CAN", "0102", None),
                ("USA", 202401, "Exports", "CAN", "0103", 7.0)]
    raw = [("USA", 202401, "Exports", "CAN", "0101", 10.4), ("USA", 202401, "Exports", "CAN", "0102", 1.0),
           ("USA", 202401, "Exports", "MEX", "0101", None)]
    found = trade_checks.table_differences(spark.createDataFrame(finished, SUMMED), spark.createDataFrame(raw, SUMMED))
    assert {tuple(r)[3:] for r in found.collect()} == {("CAN", 17.0, 11.4, 3, 2, 2), ("MEX", None, 0.0, 0, 1, 1)}


def test_files_to_rebuild_hold_differing_partners(spark, data_root, tmp_path):
    compared, files = final_jobs.check_finished_tables(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert compared.where("n_differ > 0 and finished_products > 0").count() > 0
    assert files.where("n_partner_months > 0").count() == files.count() > 0
