"""DataFrame helpers that keep work distributed.

Each helper exists because the obvious one-liner would funnel data through
one task: a global window for numbering or cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; the right copies of the keys are dropped."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__right_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__right_{k}" for k in keys])


def mark_near(df: DataFrame, key: str, wanted: DataFrame, slots: int, name: str) -> DataFrame:
    """Add ``name``: true where the row's key shares one of ``slots`` hash slots with one of the single column ``wanted``.

    True for every wanted row and few others, otherwise false or null. What is broadcast
    is one bit a slot, however many keys are wanted.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(slots)) + 1
    own = slot(F.col(wanted.columns[0]))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(own).alias("__part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("__bits"))
    bit = F.bitmap_bit_position(slot(F.col(key)))
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot(F.col(key))) == F.col("__part"), "left")
    return found.select(*df.columns, (F.getbit(byte, (bit % 8).cast("int")) == 1).alias(name))


def dense_sorted_ids(df: DataFrame, order_cols: Sequence[str], id_col: str) -> DataFrame:
    """Number distinct rows 1, 2, 3 ... in ascending order of ``order_cols``, nulls last.

    Rows are ranked within groups of the first column, and each group's offset
    comes from the cumulative sizes of the groups before it, so no single task
    has to sort the whole table. ``df`` must not contain repeated rows.
    """
    order_cols = list(order_cols)
    head, rest = order_cols[0], order_cols[1:]
    if rest:
        within = Window.partitionBy(head).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
        numbered = df.withColumn("__pos", F.row_number().over(within))
    else:
        numbered = df.withColumn("__pos", F.lit(1))
    sizes = df.groupBy(head).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy(F.col(head).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(head, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    joined = join_null_safe(numbered, offsets, [head])
    out = joined.withColumn(id_col, (F.col("__offset") + F.col("__pos")).cast("bigint"))
    return out.select(id_col, *order_cols)


def cumulative_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Count, per group, the rows whose value is at most each distinct value.

    Returns one row per (group, distinct non-null value) with ``n`` (rows with
    that value), ``cum_n`` (rows with a value at most it) and ``total_n``.
    Values are first collapsed to a histogram, so a hot value costs one row.
    The histogram is cut into ranges at approximate quantiles; running sums
    run within each range in parallel and are shifted by the sizes of the
    ranges before it. The answer is exact; only the cut points are estimated.
    ``group_cols`` should name a handful of groups, such as measure names.
    Without ``n_buckets`` the number of ranges follows the session's shuffle
    parallelism (8 at least), so the running sums spread over about as
    many tasks as the cluster is configured to use.
    """
    if n_buckets is None:
        n_buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8)
    g = list(group_cols)
    ungrouped = not g
    if ungrouped:
        df = df.withColumn("__all", F.lit(0))
        g = ["__all"]
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = hist.groupBy(*g).agg(
        F.percentile_approx(value_col, probs, 10_000).alias("__bounds"),
        F.sum("n").alias("total_n"),
    )
    with_bounds = join_null_safe(hist, F.broadcast(bounds), g)
    value = F.col(value_col)
    bucketed = with_bounds.withColumn(
        "__bucket", F.size(F.filter(F.col("__bounds"), lambda b: b < value))
    ).drop("__bounds")
    in_bucket = Window.partitionBy(*g, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.withColumn("__cum_in_bucket", F.sum("n").over(in_bucket))
    sizes = bucketed.groupBy(*g, "__bucket").agg(F.sum("n").alias("__bucket_n"))
    before = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*g, "__bucket", F.coalesce(F.sum("__bucket_n").over(before), F.lit(0)).alias("__offset"))
    keyed = join_null_safe(running, offsets, [*g, "__bucket"])
    return keyed.select(
        *([] if ungrouped else g),
        value_col,
        F.col("n").cast("bigint").alias("n"),
        (F.col("__offset") + F.col("__cum_in_bucket")).cast("bigint").alias("cum_n"),
        F.col("total_n").cast("bigint").alias("total_n"),
    )


def number_runs(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], values: Sequence[str], chunk: Column, name: str
) -> DataFrame:
    """Number the runs of unchanged ``values`` in each group from 1, in the order of ``order``.

    A run starts wherever a value differs from the row before (null equals null),
    so a return to earlier values is a new run. ``order`` must tell all rows of a
    group apart. ``chunk`` must never fall along it, such as its day: runs are found
    within (group, chunk) first, so a group with a huge share of all rows spreads
    over many tasks. A small table with each chunk's first and last values then tells
    how many runs came before it and whether it continues the last of them.
    """
    by, values = list(by), list(values)
    rows = rows.withColumn("__chunk", chunk)
    in_chunk = Window.partitionBy(*by, "__chunk").orderBy(*order)
    state = F.struct(*values)
    started = F.when(F.row_number().over(in_chunk) == 1, F.lit(0)).when(state.eqNullSafe(F.lag(state).over(in_chunk)), F.lit(0)).otherwise(F.lit(1))
    marked = rows.withColumn("__start", started)
    place = F.struct(*order)
    chunks = marked.groupBy(*by, "__chunk").agg(
        F.min_by(state, place).alias("__first"), F.max_by(state, place).alias("__last"), F.sum("__start").alias("__inner")
    )
    by_chunk = Window.partitionBy(*by).orderBy("__chunk")
    opens = F.when(F.col("__first").eqNullSafe(F.lag("__last").over(by_chunk)), F.lit(0)).otherwise(F.lit(1))
    earlier = F.sum(F.col("__opens") + F.col("__inner")).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    offsets = chunks.withColumn("__opens", opens).select(*by, "__chunk", (F.col("__opens") + F.coalesce(earlier, F.lit(0))).alias("__offset"))
    so_far = F.sum("__start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    numbered = join_null_safe(marked.withColumn("__so_far", so_far), offsets, [*by, "__chunk"])
    return numbered.withColumn(name, F.col("__offset") + F.col("__so_far")).drop("__chunk", "__start", "__so_far", "__offset")
