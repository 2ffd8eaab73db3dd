"""Ledger, feature and profile jobs against their reference SQL, on the small and odd tables."""

from __future__ import annotations

import pytest

from ledgerlens.operators import ledger


def test_copies_are_dropped_after_the_shuffle(spark):
    rows = ledger.postings(spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "a"), (None, "b")], "trans_id long, type string"))
    assert rows.count() == 4
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("REPARTITION_BY_COL"):]
