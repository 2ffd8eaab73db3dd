"""Global ranks, row numbers and running sums without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  These helpers
instead range-partition on the ordering key, number or sum rows inside each
partition, and add per-partition offsets computed from a table with one row
per partition (small, and broadcast).

The range-partitioned rows are read twice (for the partition sizes and for
the numbering), and range bounds come from sampling, so the partitioned rows
are checkpointed once to the session's checkpoint folder: both reads then see
the same partitions, and a lost executor cannot make them disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

_PART = "_ll_part"
_MONO = "_ll_mono"


def _range_partitioned(df: DataFrame, order: list[Column], num_partitions: int | None,
                       sort: bool) -> DataFrame:
    """Range-partitioned (and optionally sorted) rows, checkpointed.

    Without ``num_partitions`` adaptive execution sizes the partitions
    (coalescing neighbouring ranges keeps them contiguous), so small inputs get
    few partitions and large ones many.
    """
    checkpoint_dir(df.sparkSession)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    if sort:
        ranged = ranged.sortWithinPartitions(*order)
    return ranged.checkpoint(eager=True)


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _numbered(df: DataFrame, order_cols: Sequence[str | Column], out: str,
              num_partitions: int | None) -> DataFrame:
    """Add ``out`` = 1, 2, ... in order, and the range partition of each row."""
    order = _cols(order_cols)
    ranged = (_range_partitioned(df, order, num_partitions, sort=True)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id()))
    # monotonically_increasing_id() holds the partition index in its upper 31
    # bits and the record number inside the partition in its lower 33 bits.
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_ll_size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("_ll_size").over(before), F.lit(0)).alias("_ll_offset"))
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(out, F.col("_ll_offset") + local + 1)
            .drop(_MONO, "_ll_offset"))


def _with_bounds(numbered: DataFrame, group_cols: Sequence[str], pos: str) -> DataFrame:
    """Add the first and last ``pos`` of each group as ``_ll_first`` and ``_ll_last``.

    A group with very many rows spans many range partitions.  Rows are joined by
    partition as well as group, so such a group is never a single key of a
    shuffle; the window sees at most one row per partition and group.
    """
    keys = [_PART, *group_cols]
    parts = numbered.groupBy(*keys).agg(F.min(pos).alias("_ll_lo"), F.max(pos).alias("_ll_hi"))
    whole = Window.partitionBy(*group_cols)
    bounds = parts.select(*keys, F.min("_ll_lo").over(whole).alias("_ll_first"),
                          F.max("_ll_hi").over(whole).alias("_ll_last"))
    return numbered.join(bounds, keys)


def global_row_number(df: DataFrame, order_cols: Sequence[str | Column], out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... in the order of ``order_cols``, which must be unique."""
    return _numbered(df, order_cols, out, num_partitions).drop(_PART)


def group_row_number(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                     out: str, num_partitions: int | None = None) -> DataFrame:
    """Row number inside each group, without moving a whole group into one task."""
    if not group_cols:
        return global_row_number(df, order_cols, out, num_partitions)
    numbered = _numbered(df, [*group_cols, *order_cols], "_ll_seq", num_partitions)
    return (_with_bounds(numbered, group_cols, "_ll_seq")
            .withColumn(out, F.col("_ll_seq") - F.col("_ll_first") + 1)
            .drop("_ll_seq", "_ll_first", "_ll_last", _PART))


def global_running_sum(df: DataFrame, order_cols: Sequence[str | Column], value_cols: Sequence[str],
                       prefix: str = "cum_", num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in the order of ``order_cols`` (unique)."""
    order = _cols(order_cols)
    ranged = (_range_partitioned(df, order, num_partitions, sort=False)
              .withColumn(_PART, F.spark_partition_id()))
    upto = Window.partitionBy(_PART).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(upto).alias(f"_ll_loc_{c}") for c in value_cols])
    totals = ranged.groupBy(_PART).agg(*[F.sum(c).alias(f"_ll_tot_{c}") for c in value_cols])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *[
        F.coalesce(F.sum(f"_ll_tot_{c}").over(before), F.lit(0)).alias(f"_ll_off_{c}")
        for c in value_cols])
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.select(
        *df.columns,
        *[(F.col(f"_ll_off_{c}") + F.col(f"_ll_loc_{c}")).alias(f"{prefix}{c}") for c in value_cols])


def average_rank(df: DataFrame, value_col: str, key_cols: Sequence[str], out: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Ascending rank of ``value_col``; tied values share the mean of their positions.

    ``key_cols`` make the order unique and carry the rank back to ``df``; NULL
    values get a NULL rank.  Ties are matched within the numbered rows, which
    are read from one checkpoint, so equal values are bit-for-bit equal even
    when ``df`` recomputes floating-point aggregates slightly differently.
    """
    keys = list(key_cols)
    present = df.filter(F.col(value_col).isNotNull()).select(value_col, *keys)
    numbered = _numbered(present, [value_col, *keys], "_ll_pos", num_partitions)
    ranked = _with_bounds(numbered, [value_col], "_ll_pos").select(
        *keys, ((F.col("_ll_first") + F.col("_ll_last")) / 2.0).alias(out))
    return df.join(ranked, keys, "left")


def grouped_average_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                         key_cols: Sequence[str], out: str,
                         num_partitions: int | None = None) -> DataFrame:
    """``average_rank`` inside each group of ``group_cols``; rows with a NULL value are dropped.

    Returns the numbered rows (all columns of ``df``) with ``out``.
    """
    present = df.filter(F.col(value_col).isNotNull())
    numbered = _numbered(present, [*group_cols, value_col, *key_cols], "_ll_seq", num_partitions)
    starts = _with_bounds(numbered, group_cols, "_ll_seq").withColumn(
        "_ll_pos", F.col("_ll_seq") - F.col("_ll_first") + 1).drop("_ll_seq", "_ll_first", "_ll_last")
    return (_with_bounds(starts, [*group_cols, value_col], "_ll_pos")
            .withColumn(out, (F.col("_ll_first") + F.col("_ll_last")) / 2.0)
            .drop("_ll_pos", "_ll_first", "_ll_last", _PART))


def exact_quantiles(df: DataFrame, value_col: str, qs: Sequence[float],
                    group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """``(group..., q, value)``: linear interpolation at position (n - 1) * q of the sorted values.

    Values are numbered in order within each group by the distributed row
    numbering; only the two rows around each wanted position are then read.
    Ties are broken by a random number, which keeps a value held by many
    rows from filling one range partition.  NULL values are ignored.
    """
    groups = list(group_cols)
    values = df.filter(F.col(value_col).isNotNull()).select(
        *groups, F.col(value_col).cast("double").alias("_ll_v"), F.rand(17).alias("_ll_tie"))
    numbered = group_row_number(values, groups, ["_ll_v", "_ll_tie"], "_ll_pos", num_partitions)
    sizes = numbered.groupBy(*groups).agg(F.max("_ll_pos").alias("_ll_n"))
    wanted = sizes.select(*groups, "_ll_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    h = (F.col("_ll_n") - 1) * F.col("q")
    wanted = wanted.select(*groups, "q", (F.floor(h) + 1).cast("long").alias("_ll_lo"),
                           (h - F.floor(h)).alias("_ll_frac"), "_ll_n")
    wanted = wanted.withColumn("_ll_hi", F.least(F.col("_ll_lo") + 1, F.col("_ll_n")))
    picks = wanted.select(*groups, F.explode(F.array("_ll_lo", "_ll_hi")).alias("_ll_pos")).distinct()
    at = numbered.join(F.broadcast(picks) if not groups else picks, [*groups, "_ll_pos"]) \
        .select(*groups, "_ll_pos", "_ll_v")
    lo = at.select(*groups, F.col("_ll_pos").alias("_ll_lo"), F.col("_ll_v").alias("_ll_vlo"))
    hi = at.select(*groups, F.col("_ll_pos").alias("_ll_hi"), F.col("_ll_v").alias("_ll_vhi"))
    out = wanted.join(lo, [*groups, "_ll_lo"]).join(hi, [*groups, "_ll_hi"])
    return out.select(*groups, "q", (F.col("_ll_vlo") + F.col("_ll_frac") *
                                     (F.col("_ll_vhi") - F.col("_ll_vlo"))).alias("value"))
