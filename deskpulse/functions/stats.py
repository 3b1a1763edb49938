"""Aggregation helpers with exact half-up rounding.

Means are computed as exact decimal ``sum / count`` and only then rounded, so
a mean that is exactly half-way rounds up and no binary-float error decides
the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import ensure_checkpoint_dir


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is TRUE (NULL counts as false); 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def _exact_sum(col: Column, integral: bool) -> Column:
    s = F.sum(col)
    return s.cast("decimal(20,0)") if integral else s


def exact_mean(col: Column, integral: bool = False) -> Column:
    """Decimal mean of the non-null values; NULL when there are none.

    ``integral`` marks integer inputs, whose sum is widened to a decimal so the
    division is exact; decimal inputs keep their own type.
    """
    return F.try_divide(_exact_sum(col, integral), F.count(col))


def round_half_up(x: Column, places: int) -> Column:
    """Round a decimal half up and return a double."""
    return F.round(x, places).cast("double")


def mean_rounded(col: Column, places: int = 2, integral: bool = False) -> Column:
    return round_half_up(exact_mean(col, integral), places)


def mean_double(col: Column, integral: bool = False) -> Column:
    """Unrounded mean as a double, from the exact decimal mean."""
    return exact_mean(col, integral).cast("double")


def pct(part: Column, whole: Column, places: int | None = 2) -> Column:
    """100 × part ÷ whole, exact before rounding; NULL when whole is 0."""
    q = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return round_half_up(q, places) if places is not None else q.cast("double")


def ratio(part: Column, whole: Column) -> Column:
    """part ÷ whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Distinct non-null values, ascending, joined by ``sep``; NULL if none."""
    arr = F.array_sort(F.collect_set(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def running_totals(df: DataFrame, order: Column, values: list[str], partitions: int = 0) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over all rows up to and including this one
    in ``order``, without moving all rows into one task.

    Rows are range-partitioned on ``order`` (partition ids follow the order),
    each partition's totals are summed into a table with one row per
    partition, and each row adds the offset of the partitions before it to
    its running sum inside its own partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below must see the same partitions, and each evaluation samples
    # its own range boundaries, so the partitioned rows are stored first.
    ensure_checkpoint_dir(df.sparkSession)
    parted = df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = parted.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                      for v in values])
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = parted.join(F.broadcast(offsets), "_pid")
    for v in values:
        out = out.withColumn(f"cum_{v}", col_sum(v, inside) + F.col(f"_o_{v}"))
    return out.drop("_pid", *[f"_o_{v}" for v in values])


def col_sum(name: str, window) -> Column:
    return F.sum(name).over(window)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` becomes a single scalar subquery (a struct of its columns),
    which Spark evaluates once and inlines; no join is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_scalars.`{c}`").alias(c) for c in one_row.columns])


def with_group_mean(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``df`` with the mean of ``value`` in each row's group (NULL is a group too).

    The means are aggregated first and joined back, so that no task holds all
    rows of a large group, as a window would.
    """
    means = df.groupBy(F.col(group).alias("_group")).agg(F.avg(F.col(value).cast("double")).alias(name))
    return df.join(means, F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")
