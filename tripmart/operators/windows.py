"""Ranking and ordered-window operators.

Top-k per group uses `row_number` with a `<= k` filter, which Spark executes as a
`WindowGroupLimit` on both sides of the shuffle: each map task forwards at most k rows per
group, so a hot group cannot flood one reducer.

Row-count windows over a whole ordered series (`centered_moving_average`) never gather the
series into one task: rows are numbered with a range shuffle, cut into blocks, and each block
carries copies of the neighbouring rows its frames reach into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import bounded_broadcast
from tripmart.session import shared_dir

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """The first `n` rows of each group of `keys` in `order_by` order, numbered 1..n in
    `rank_col` when given. NULL keys form one group. Make `order_by` total for repeatable
    results."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def dedup_by_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per group of `keys`: the first in `order_by` order."""
    return top_n_per_group(df, keys, order_by, 1)


def sequence_number(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "seq",
) -> DataFrame:
    """Add the 1-based position of each row in `order_by` order within `partition_by`.

    Rows are range-partitioned on (partition_by, order_by) and sorted inside each partition,
    so every task numbers a contiguous slice; a small table of per-slice counts then gives
    each slice its offset. The numbered rows are checkpointed so the numbering is fixed before
    it is used twice. `order_by` should be unique within a group for a repeatable numbering.
    """
    keys = list(partition_by)
    ordered = list(order_by)
    ranged = df.repartitionByRange(*keys, *ordered).sortWithinPartitions(*keys, *ordered)
    rowid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("__rowid", rowid).withColumns(
        {"__slice": F.shiftright("__rowid", 33), "__pos": F.col("__rowid").bitwiseAND((1 << 33) - 1)}
    ).drop("__rowid")
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy("__slice", *keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    # Keys are matched null-safely: a NULL key is a group of its own.
    right = bounded_broadcast(offsets.select(
        F.col("__slice").alias("__r_slice"), *[F.col(k).alias(f"__r_{k}") for k in keys], "__first", "__offset"
    ))
    cond = F.col("__slice") == F.col("__r_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__r_{k}"))
    numbered = tagged.join(right, cond, "inner")
    seq = F.col("__offset") + F.col("__pos") - F.col("__first") + 1
    helpers = ["__slice", "__pos", "__first", "__offset", "__r_slice", *[f"__r_{k}" for k in keys]]
    return numbered.withColumn(name, seq).drop(*helpers)


def centered_moving_average(
    df: DataFrame,
    order_by: str,
    value: str,
    size: int,
    partition_by: Sequence[str] = (),
    name: str = "moving_avg",
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Mean of `value` over a centred frame of `size` rows: `size // 2` rows before the current
    one, the row itself and `(size - 1) // 2` after, counted in `order_by` order within
    `partition_by`. NULL unless the frame holds `size` rows with non-NULL values, so the first
    and last rows of a series are NULL. Rows, not clock time: gaps are skipped.

    The series is numbered, cut into blocks of `block_rows` rows, and each block gets copies of
    the rows just outside it; every block then evaluates an ordinary window frame on its own.
    """
    if size < 1:
        raise ValueError("size must be positive")
    lead_rows, lag_rows = size // 2, (size - 1) // 2
    block = max(block_rows, size)
    seq = sequence_number(df, [order_by], partition_by, "__seq")
    home = F.floor((F.col("__seq") - 1) / block)
    pos = (F.col("__seq") - 1) % block
    # A row is also needed by the previous block's last frames (look-ahead) and by the next
    # block's first frames (look-back).
    copies = F.array(
        home,
        F.when((pos < lag_rows) & (home > 0), home - 1),
        F.when(pos >= block - lead_rows, home + 1),
    )
    spread = seq.withColumn("__home", home).withColumn("__block", F.explode(copies)).where(
        F.col("__block").isNotNull()
    )
    w = (
        Window.partitionBy(*partition_by, "__block")
        .orderBy("__seq")
        .rowsBetween(-lead_rows, lag_rows)
    )
    framed = spread.withColumn("__cnt", F.count(F.col(value)).over(w)).withColumn(
        "__avg", F.avg(F.col(value)).over(w)
    )
    result = framed.where(F.col("__block") == F.col("__home"))
    result = result.withColumn(name, F.when(F.col("__cnt") == size, F.col("__avg")))
    return result.drop("__seq", "__home", "__block", "__cnt", "__avg")
