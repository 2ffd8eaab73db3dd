"""Delimited text, per-account store, ingest with quarantine, upserts and streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.features import account_features
from ledgerlens.operators.ledger import postings
from ledgerlens.sources import account_store, bank_files, delimited, files, keyed_table
from ledgerlens.sources.schemas import LOAN, TRANS
from ledgerlens.streaming import ledger_stream


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-io-")


def _trans_rows():
    # Made-up postings with awkward text: NULL, empty, a space, quotes, commas, accents.
    texts = [None, "", " ", ' a,"b" ', "čřžýá ů", "x;y", "  lead", "trail  "]
    return [(i, 10 + i % 3, 930101 + i, "credit", 0.1 * i + 1e-12 if i % 2 else None,
             1e17 / (i + 1), t, None if i % 2 else "AB", None if i % 3 else 123456789012)
            for i, t in enumerate(texts)]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], "op", r[4], r[5], r[6], r[7], r[8])
                                for r in _trans_rows()], TRANS)
    back = delimited.csv_round_trip(df, os.path.join(scratch, "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_write_by_account_folders(spark, scratch):
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], "op", 1.0, 2.0, r[6], r[7], r[8])
                                for r in _trans_rows()], TRANS)
    path = account_store.write_by_account(df, os.path.join(scratch, "store"))
    counts = dict(account_store.rows_per_account(spark, path).collect())
    assert counts == {10: 3, 11: 3, 12: 2}
    one = account_store.read_account_folder(spark, path, 11)
    assert sorted(r["trans_id"] for r in one.collect()) == [1, 4, 7]


def test_account_store_is_counted_by_its_list_of_folders(spark, scratch):
    path = os.path.join(scratch, "listed")
    rows = spark.range(3000).selectExpr("id AS trans_id", "nullif(id % 40, 7) AS account_id", "if(id % 3 = 0, NULL, 'ž') AS bank")
    account_store.write_by_account(rows.where("account_id < 5"), path)
    account_store.write_by_account(rows.where("account_id IS NULL OR account_id > 3"), path)
    counts = account_store.rows_per_account(spark, path)
    assert all("/_folders/" in file for file in counts.inputFiles())
    assert dict(counts.collect()) == {k: 75 for k in [None, *range(4, 7), *range(8, 40)]}
    stored = account_store.read_store(spark, path).select(rows.columns)
    assert sorted(stored.collect()) == sorted(rows.where("account_id IS NULL OR account_id > 3").collect())


def test_ingest_quarantines_bad_rows(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # A made-up extract: one good row, one with text in a number column, one short row.
    with open(os.path.join(src, "loan.csv"), "w", encoding="utf-8") as fh:
        fh.write("loan_id;account_id;date;amount;duration;payments;status\n")
        fh.write("1;10;930705;1000;12;84;\n")
        fh.write("2;11;930706;lots;12;84;1\n")
        fh.write("3;12\n")
    report = bank_files.ingest_bank_files(spark, src, os.path.join(scratch, "out"), ["loan"]).first()
    assert (report["rows_read"], report["rows_loaded"], report["rows_rejected"]) == (3, 1, 2)
    loaded = spark.read.parquet(os.path.join(scratch, "out", "loan")).collect()
    assert len(loaded) == 1 and loaded[0]["status"] is None and loaded[0]["loan_id"] == 1
    assert spark.read.parquet(os.path.join(scratch, "out", "_quarantine", "loan")).count() == 2


def test_upsert_replaces_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "loan")
    a = spark.createDataFrame([(1, 10, 930101, 100, 12, 9, None), (2, 11, 930101, 200, 12, 17, 1)], LOAN)
    b = spark.createDataFrame([(2, 11, 930101, 200, 12, 17, -1), (3, 12, 930101, 300, 24, 13, None)], LOAN)
    keyed_table.upsert(spark, path, a, "loan_id")
    keyed_table.upsert(spark, path, b, "loan_id")
    first = sorted(map(tuple, keyed_table.read_current(spark, path, LOAN).collect()))
    keyed_table.upsert(spark, path, b, "loan_id")
    again = sorted(map(tuple, keyed_table.read_current(spark, path, LOAN).collect()))
    assert first == again
    assert [r[0] for r in first] == [1, 2, 3] and first[1][6] == -1 and first[0][6] is None


def test_streams_drop_late_copies_and_survive_restart(spark, scratch):
    rows = [(i, 10 + i % 2, 930101 + i, "credit" if i % 3 else "withdrawal", None,
             float(i), 100.0 * i, None, None, None) for i in range(1, 13)]
    full = spark.createDataFrame(rows, TRANS)
    src = os.path.join(scratch, "src")
    # The first batch, then a later batch holding a copy of posting 1 and new postings.
    full.filter("trans_id <= 6").coalesce(1).write.parquet(os.path.join(src, "b1"))
    ingest = lambda: ledger_stream.ingest_ledger(
        spark, os.path.join(src, "*"), os.path.join(scratch, "ledger"), os.path.join(scratch, "ck1"))
    feats = lambda: ledger_stream.stream_account_features(
        spark, os.path.join(src, "*"), os.path.join(scratch, "feat"), os.path.join(scratch, "ck2"))
    ingest().awaitTermination()
    feats().awaitTermination()
    full.filter("trans_id > 6 OR trans_id = 1").coalesce(1).write.parquet(os.path.join(src, "b2"))
    ingest().awaitTermination()
    feats().awaitTermination()
    ledger = spark.read.parquet(os.path.join(scratch, "ledger"))
    assert ledger.count() == 12 and ledger.select("trans_id").distinct().count() == 12
    got = {r["account_id"]: r for r in ledger_stream.current_account_features(
        spark, os.path.join(scratch, "feat")).collect()}
    expected = {r["account_id"]: r for r in account_features(postings(full)).collect()}
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert got[k]["num_transactions"] == r["num_transactions"]
        assert got[k]["date_diff"] == r["date_diff"]
        assert abs(got[k]["balance_mean"] - r["balance_mean"]) < 1e-9
    assert F is not None


def test_ingest_looks_ids_up_in_the_ledger_and_keeps_no_state(spark, tmp_path):
    source, ledger, checkpoint = (str(tmp_path / name) for name in ("src", "ledger", "checkpoint"))
    # Made-up postings: each file repeats ids of the one before, and its own.
    for first in (0, 5, 10):
        rows = spark.range(first, first + 10).selectExpr("id AS trans_id", "id % 3 AS account_id", "930101 AS date", "'credit' AS type")
        rows.union(rows).coalesce(1).write.mode("append").parquet(source)
        query = ledger_stream.ingest_ledger(spark, source, ledger, checkpoint, files_per_batch=1)
        query.awaitTermination()
        assert all(not p["stateOperators"] for p in query.recentProgress)
    stored = ledger_stream.read_ledger(spark, ledger)
    assert stored.columns == TRANS.names and sorted(r["trans_id"] for r in stored.collect()) == list(range(20))


def test_feature_stream_keeps_state_for_accounts_only(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("src", "features", "checkpoint"))
    # Made-up postings, each sent twice.
    rows = spark.range(60).selectExpr("id AS trans_id", "id % 3 AS account_id", "930101 AS date", "'credit' AS type", "1D AS amount")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(source)
        query = ledger_stream.stream_account_features(spark, source, table, checkpoint)
        query.awaitTermination()
        assert all(state["numRowsTotal"] <= 3 for p in query.recentProgress for state in p["stateOperators"])
    found = ledger_stream.current_account_features(spark, table).select("account_id", "num_transactions")
    assert dict(found.collect()) == {0: 20, 1: 20, 2: 20}


def test_feature_stream_keeps_numbers_only_and_a_missing_id_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("src", "features", "checkpoint"))
    # Made-up postings, one of them without an id, each sent twice.
    rows = spark.range(9).selectExpr("nullif(id, 0) AS trans_id", "1L AS account_id", "930101 AS date", "'withdrawal' AS type", "2D AS amount")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(source)
        ledger_stream.stream_account_features(spark, source, table, checkpoint).awaitTermination()
    found = ledger_stream.current_account_features(spark, table).first()
    assert (found["num_transactions"], found["total_withdrawn"]) == (9, 18)
    # Copies of rows with text can only be dropped by sorting whole batches.
    assert "string" not in dict(spark.read.parquet(f"{checkpoint}/postings").dtypes).values()


def test_feature_csv_types_are_inferred(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, "a", None), (2, None, "b", 7)],
                               "loan_id int, balance_mean double, tag string, disp int")
    path = delimited.write_delimited(df, os.path.join(scratch, "features"))
    back = delimited.read_inferred(spark, path)
    types = dict(back.dtypes)
    assert types["loan_id"] == "int" and types["balance_mean"] == "double" and types["disp"] == "int"
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_large_text_tables_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "FILE_ROWS", 10)
    rows = spark.range(95).selectExpr("id", "concat('a\\nb', id) AS note").coalesce(1)
    back = delimited.csv_round_trip(rows, str(tmp_path / "cut"))
    assert len(back.inputFiles()) == 10 and sorted(back.collect()) == sorted(rows.collect())
    whole = delimited.write_delimited(rows, str(tmp_path / "whole"), single_file=True)
    assert len(spark.read.text(whole).inputFiles()) == 1


def test_one_file_is_written_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PIECE", 1000)
    # Made-up texts: absent, empty, quoted and, in the second table only, with a line break.
    rows = spark.range(0, 5000, 1, 7).selectExpr("id", "element_at(array(NULL, '', ' ž', 'a,\"b\"'), int(id % 4) + 1) AS note")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        for name, table, split in (("plain", rows, True), ("broken", rows.selectExpr("id", "concat(note, '\\n') AS note"), False)):
            back = delimited.export_file(table, str(tmp_path / name))
            assert len(back.inputFiles()) == 1 and (back.rdd.getNumPartitions() > 1) == split
            assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
            assert len(list((tmp_path / name).glob("part-*"))) == 1
        assert delimited.export_file(rows.limit(0), str(tmp_path / "none")).count() == 0
        assert next((tmp_path / "none").glob("part-*")).read_text() == "id,note\n"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
