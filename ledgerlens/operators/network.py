"""Neural networks with two hidden layers, trained in mini-batches on the executors.

The training rows are packed into shards.  Every network trains on every shard
in a task of its own, batch by batch, and the shards' networks are averaged, by
rows, every few epochs.  A table that fits one shard is trained exactly as one
process would train it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir, ship_by_value

SHARD_ROWS = 100_000  # training rows in a shard, on average
SHARED_EPOCHS = 10    # epochs between two averages
PART = 1 << 16        # numbers of a network that are averaged together
RATE, KEEP, KEEP_SQUARES = 0.01, 0.9, 0.999  # Adam: first step size and decay of both averages


def layers(flat: np.ndarray, inputs: int, width: int) -> list[np.ndarray]:
    """Views of the weights and biases of the three layers: width, width // 2 and one unit."""
    shapes = [(inputs, width), (width,), (width, width // 2), (width // 2,), (width // 2, 1), (1,)]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]


def new_network(inputs: int, width: int, seed: int) -> np.ndarray:
    """Uniform starting weights scaled by the size of each layer; biases are 0."""
    size = (inputs + 1) * width + (width + 2) * (width // 2) + 1
    flat, rng = np.zeros(size, np.float32), np.random.default_rng([seed, width])
    for weights in layers(flat, inputs, width)[::2]:
        reach = np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-reach, reach, weights.shape)
    return flat


def probabilities(flat: np.ndarray, x: np.ndarray, width: int) -> np.ndarray:
    """The network's probability of label 1 for each row."""
    w1, b1, w2, b2, w3, b3 = layers(flat, x.shape[1], width)
    hidden = np.maximum(np.maximum(x @ w1 + b1, 0) @ w2 + b2, 0)
    return 1 / (1 + np.exp(-np.clip((hidden @ w3 + b3)[:, 0].astype(np.float64), -500, 500)))


def train_epochs(state: np.ndarray, steps: int, x: np.ndarray, y: np.ndarray, width: int, epochs: range, of: int,
                 batch: int, rng: np.random.Generator) -> int:
    """Go through the rows once per epoch in random batches, changing ``state`` in place; returns the steps so far.

    ``state`` holds the network and Adam's two running averages.  The step size
    falls evenly over all ``of`` epochs, to a tenth.
    """
    flat, mean, square = state
    w1, b1, w2, b2, w3, b3 = layers(flat, x.shape[1], width)
    slope = np.empty_like(flat)
    g1, c1, g2, c2, g3, c3 = layers(slope, x.shape[1], width)
    for epoch in epochs:
        size = RATE * (1 - 0.9 * epoch / of)
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at:at + batch]
            own = x[rows]
            first = np.maximum(own @ w1 + b1, 0)
            second = np.maximum(first @ w2 + b2, 0)
            error = (1 / (1 + np.exp(-np.clip(second @ w3 + b3, -60, 60))) - y[rows, None]) / len(rows)
            g3[:], c3[:] = second.T @ error, error.sum(0)
            back = (error @ w3.T) * (second > 0)
            g2[:], c2[:] = first.T @ back, back.sum(0)
            back = (back @ w2.T) * (first > 0)
            g1[:], c1[:] = own.T @ back, back.sum(0)
            steps += 1
            mean += (1 - KEEP) * (slope - mean)
            square += (1 - KEEP_SQUARES) * (slope * slope - square)
            rate = size * np.sqrt(1 - KEEP_SQUARES ** steps) / (1 - KEEP ** steps)
            flat -= rate * mean / (np.sqrt(square) + 1e-7)
    return steps


def train_networks(rows: DataFrame, widths: Sequence[int], epochs: int = 50, batch: int = 100, seed: int = 7,
                   shard_rows: int = SHARD_ROWS) -> dict[int, np.ndarray]:
    """Train one network for each width on rows with ``key``, ``x`` (array of doubles) and ``y`` (0 or 1).

    Only the networks pass through the driver; their size depends on ``widths`` alone.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n, inputs = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not n:
        raise ValueError("no training rows")
    shards = -(-n // shard_rows)

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        x = table.column("x").combine_chunks().flatten().to_numpy().astype(np.float32)
        return pa.table({"shard": table.column("shard")[:1], "x": pa.array([x.tobytes()], pa.binary()),
                         "y": pa.array([table.column("y").to_numpy().astype(np.float32).tobytes()], pa.binary())})

    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    blocks = rows.select("key", "x", "y", shard).groupBy("shard").applyInArrow(
        packed, "shard long, x binary, y binary").checkpoint()
    # One task for each network and shard, the widest networks first.
    widest = F.array(*[F.lit(int(w)) for w in sorted(widths, reverse=True)])
    tasks = blocks.select("shard", "x", "y", F.posexplode(widest).alias("place", "width")).withColumn(
        "task", (F.col("place") * shards + F.col("shard")).cast("int"))
    states = {w: np.stack([new_network(inputs, w, seed), *np.zeros((2, len(new_network(inputs, w, seed))), np.float32)])
              for w in widths}
    steps = dict.fromkeys(widths, 0)
    for begun in range(0, epochs, SHARED_EPOCHS):
        now = range(begun, min(begun + SHARED_EPOCHS, epochs))
        shared = spark.sparkContext.broadcast((states, steps))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task in (row for part in batches for row in part.to_pylist()):
                width, (given, taken) = task["width"], shared.value
                y = np.frombuffer(task["y"], np.float32)
                x = np.frombuffer(task["x"], np.float32).reshape(len(y), -1)
                state = given[width].copy()
                done = train_epochs(state, taken[width], x, y, width, now, epochs, batch,
                                    np.random.default_rng([seed, width, task["shard"], begun]))
                flat = state.ravel()
                for part, at in enumerate(range(0, len(flat), PART)):
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()), "part": pa.array([part], pa.int32()), "rows": [len(y)],
                        "steps": [done], "numbers": pa.array([flat[at:at + PART]], pa.list_(pa.float32()))})

        def averaged(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, weight, most = 0.0, 0, 0
            for row in (row for part in parts for row in zip(part.column("rows").to_pylist(), part.column("steps").to_pylist(),
                                                             part.column("numbers"))):
                total = total + row[0] * row[2].values.to_numpy().astype(np.float64)
                weight, most = weight + row[0], max(most, row[1])
            yield pa.RecordBatch.from_pydict({
                "width": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()),
                "steps": [most], "numbers": pa.array([(total / weight).astype(np.float32)], pa.list_(pa.float32()))})

        trained = tasks.repartitionById(int(shards * len(widths)), "task").mapInArrow(
            train, "width int, part int, rows long, steps long, numbers array<float>")
        if shards > 1:
            trained = trained.groupBy("width", "part").applyInArrow(
                averaged, "width int, part int, steps long, numbers array<float>")
        for row in trained.select("width", "part", "steps", "numbers").toArrow().to_batches():
            for width, part, taken, numbers in zip(row.column(0).to_pylist(), row.column(1).to_pylist(),
                                                   row.column(2).to_pylist(), row.column(3)):
                flat = states[width].reshape(-1)
                flat[part * PART:(part + 1) * PART] = numbers.values.to_numpy()
                steps[width] = taken
        shared.unpersist()
    return {width: state[0] for width, state in states.items()}


def network_scores(networks: dict[int, np.ndarray], x: str) -> Column:
    """The probabilities that the networks give to the features in column ``x``, in the order of ``networks``; NULL for NULL."""
    @F.pandas_udf("array<double>")
    def scores(features: pd.Series) -> pd.Series:
        out: list = [None] * len(features)
        known = np.flatnonzero(features.notna())
        if len(known):
            rows = np.stack(features.to_numpy()[known]).astype(np.float32)
            each = np.stack([probabilities(flat, rows, width) for width, flat in networks.items()], axis=1)
            for i, row in zip(known, each):
                out[i] = row.tolist()
        return pd.Series(out, dtype="object")

    return scores(x)


ship_by_value(__name__)
