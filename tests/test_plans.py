"""Physical-plan properties that matter at ledger scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import ranks
from ledgerlens.plans import ledger_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_rollup_is_hash_aggregated_without_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(ledger_jobs.model_table(spark, folder))
    assert "SortAggregate" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "partial_stddev_samp" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(ledger_jobs.account_features(spark, folder))
    assert "k_symbol" not in plan and "operation" not in plan


def test_account_filter_reaches_the_scan(spark, data_root):
    plan = _plan(ledger_jobs.read_account(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,10)]" in plan


def test_sorted_ledger_comes_out_in_sequence(spark, data_root):
    rows = ledger_jobs.sort_ledger(spark, f"{data_root}/sf0.001").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["account_id"], r["date_epoch"], r["trans_id"]) for r in rows]
    assert keys == sorted(keys)


def test_row_level_loan_joins_stay_hash_aggregated(spark, data_root):
    from ledgerlens.operators import ledger
    from ledgerlens.sources.tables import BankTables
    t = BankTables(spark, f"{data_root}/sf0.001")
    posted = ledger.postings(t.trans, ("account_id", "date", "type", "amount", "balance", "operation"))
    for df in (ledger.loan_ledger(posted, ledger.distinct_loans(t.loan)),
               ledger.account_timeline(posted, ledger.distinct_loans(t.loan)),
               ledger.accounts_without_loan(posted, t.loan)):
        plan = _plan(df)
        assert "SortAggregate" not in plan and "PythonUDF" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_groups_are_spread_over_the_joins_of_ranks(spark):
    # Made-up rows: one group and one value hold nearly all of them.
    rows = spark.range(400).select(F.col("id"), F.when(F.col("id") < 390, "a").otherwise("b").alias("g"),
                                   F.when(F.col("id") % 50 > 0, 1.0).otherwise(F.col("id") * 1.0).alias("x"))
    ranked = ranks.grouped_average_rank(rows, ["g"], "x", ["id"], "r", num_partitions=8)
    expected = rows.toPandas().set_index("id")
    expected = expected.groupby("g")["x"].rank().to_dict()
    assert {r["id"]: r["r"] for r in ranked.collect()} == expected
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ranks.group_row_number(rows, ["g"], ["x", "id"], "n", 8))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("_ll_part" in line for line in joins)
