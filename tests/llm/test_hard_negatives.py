"""Hard negatives against brute force over all pairs of an anchor and a row."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.llm.hard_negatives import hard_negatives, mined_embeddings
from ledgerlens.llm.vertical_scan import best_in_windows


def brute_force(rows: dict[int, tuple[int, list[int]]], step: int) -> set[tuple]:
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in rows.items()
                        if i != anchor and len(other) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -s) for s, i, own in scored if own != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out |= {(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fit[:3], 1)}
    return out


def test_mined_embeddings_equal_brute_force(spark, folder):
    rows = {}
    for r in pq.read_table(f"{folder}/embeddings.parquet").to_pylist():
        x = r["embedding"]
        if r["vec_id"] is None or r["label"] is None or x is None or any(v is None or not math.isfinite(v) for v in x):
            continue
        row = ((r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], [math.floor(256 * v) for v in x])
        rows[r["vec_id"]] = min(row, rows.get(r["vec_id"], row))
    got = [tuple(r) for r in mined_embeddings(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 50)


def test_odd_vectors_ties_and_large_numbers(spark):
    rng = np.random.default_rng(2)
    rows = {i: (i % 3, rng.integers(-3, 9, 4).tolist()) for i in range(120)}  # many ties
    rows |= {200 + i: (i % 2, (rng.integers(1, 9, 2) * 10 ** 8 + i).tolist()) for i in range(20)}
    given = [(i, label, vector, "x") for i, (label, vector) in rows.items()]
    given += [given[0], (None, 1, [1, 2, 3, 4], "x"), (500, None, [1, 2, 3, 4], "x"), (510, 1, None, "x"), (520, 1, [1, None], "x"), (530, 1, [], "x")]
    frame = spark.createDataFrame(given, "vec_id long, label int, vector array<long>, block string")
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 10)
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_scan_drops_rows_before_all_dimensions_are_read():
    rng = np.random.default_rng(4)
    columns = rng.integers(-40, 40, (64, 5000)).astype(float)
    query = np.zeros(64)
    query[[3, 9, 20, 41]] = 50, -40, 30, 25
    rows, scores = best_in_windows(columns, columns.min(axis=1), columns.max(axis=1), query, [(-np.inf, np.inf)], 5, np.arange(5000))
    exact = query @ columns
    assert len(rows) < 20 and np.array_equal(scores, exact[rows])
    assert set(np.sort(exact)[-5:]) <= set(scores)
