"""Pipeline stages on rows made up for the tests: null and repeated ids, repeated rows, columns of any name, no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from carrack.llm import findings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, {} string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    item = "what is the name of the river that flows through this town"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def prose(seed: int, count: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(3, 7))) for _ in range(count))


def table(spark, texts, extra="other"):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in texts], SCHEMA.format(extra)).repartition(3)


def found(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


@pytest.mark.parametrize("extra", ["quality", "words", "copy", "key", "spans", "row", "secrets", "text_key"])
def test_stages_keep_the_right_rows_and_all_columns(spark, folder, extra):
    one, two, tainted = prose(1), prose(2), prose(3) + " What is the NAME of the river that flows through this town?"
    rows = [(1, one), (2, one + " more"), (3, two), (3, two), (3, one), (None, one), (None, prose(4)), (None, prose(5)),
            (5, tainted), (None, tainted + " again and"), (5, prose(6)), (6, None), (7, ""), (7, "short")]
    docs = table(spark, rows, extra)
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert found(good) == sorted(rows[:11], key=str) and good.columns == docs.columns
    if extra not in ("key", "copy", "row"):
        return
    distinct = corpus_pipeline.keep_distinct(spark, docs, folder)
    assert found(distinct) == sorted([(1, one), (3, two), *rows[6:9], *rows[10:]], key=str) and distinct.columns == docs.columns
    clean = corpus_pipeline.keep_uncontaminated(spark, docs, folder)
    assert found(clean) == sorted([*rows[:8], *rows[10:]], key=str) and clean.columns == docs.columns


@pytest.mark.parametrize("extra", ["secrets", "spans", "row"])
def test_secrets_are_cut_by_position(spark, extra):
    # The keys are made up for the test.
    texts = ["é zz12 key aaazz12bbb, zz12", "no key zz12", None]
    docs = table(spark, [(None, texts[0]), (1, texts[1]), (1, texts[0]), (2, texts[2])], extra)
    key = {r.text: r.k for r in docs.selectExpr("text", "xxhash64(text) as k").collect()}
    secrets = spark.createDataFrame(
        [(i, key[texts[0]], a, b, True) for i in (None, 1) for a, b in ((11, 21), (14, 18), (17, 23))] + [(1, key[texts[1]], 0, 2, False)],
        "doc_id long, text_key long, start int, end int, is_secret boolean")
    clean = findings.redact_secrets(docs, secrets)
    cut = "é zz12 key [secret]zz12"
    assert found(clean) == sorted([(None, cut), (1, texts[1]), (1, cut), (2, None)], key=str) and clean.columns == docs.columns
    assert {r.n_chars for r in clean.where(f"text = '{cut}'").collect()} == {len(cut)}


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality_rules", "near_duplicates", "decontamination", "secret_scan", "packing"]
    docs = table(spark, [(k % 5 or None, prose(k // 2)) for k in range(12)])
    for part in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{part}.parquet").write.parquet(f"{tmp_path}/{part}.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.ids_crc32 for r in packed if r.start == 0}) == 6
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
