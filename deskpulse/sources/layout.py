"""Row order for stored tables in which a filter on any of several columns skips most files.

Each column's values are cut into up to 64 ranges that hold about the same number of rows.
The bits of a row's range numbers, taken in turn from each column, make one number, its place
on a Z-order curve. Rows close on the curve are close in every column, so each file covers a
small part of every column's values, which its minimum and maximum show to readers.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a column's range number, and rows from which the ranges are learned. The ranges
#: only shape the files: every row is kept, wherever its values lie.
BITS, SAMPLE_ROWS = 6, 10_000


def range_starts(values: list) -> list:
    """Where the ranges after the first start: at most 63 different values, in order."""
    ordered = sorted(v for v in values if v is not None)
    return sorted({ordered[len(ordered) * k >> BITS] for k in range(1, 1 << BITS)} - {ordered[0]}) if ordered else []


def range_number(value: Column, starts: list) -> Column:
    """The range that holds a value, spread over all 64 numbers; 0 for a null."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit((low << BITS) // (len(starts) + 1))
        middle = (low + high) // 2
        return F.when(value < F.lit(starts[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(value.isNull(), 0).otherwise(search(0, len(starts)))


def z_value(numbers: Sequence[Column]) -> Column:
    """The bits of all numbers in turn, highest first."""
    place = BITS * len(numbers)
    total = F.lit(0).cast("long")
    for bit in reversed(range(BITS)):
        for number in numbers:
            place -= 1
            total = total + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1).cast("long"), place)
    return total


def z_ordered(df: DataFrame, keys: Sequence[str], partitions: Optional[int] = None) -> DataFrame:
    """The rows in Z-order of up to ten keys. Without a number of partitions, adaptive
    execution joins small neighbours until they reach its advisory size in bytes."""
    sample = df.select(*keys).orderBy(F.xxhash64(*keys)).limit(SAMPLE_ROWS).collect()
    numbers = {f"_range_{k}": range_number(F.col(key), range_starts([row[k] for row in sample])) for k, key in enumerate(keys)}
    placed = df.withColumns(numbers).withColumn("_place", z_value([F.col(name) for name in numbers]))
    order = ["_place", *keys]
    spread = placed.repartitionByRange(partitions, *order) if partitions else placed.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order).drop("_place", *numbers)
