"""Numbers the rows of a whole table without bringing them together in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize

# ``monotonically_increasing_id`` puts the partition above this many bits of row number.
_ROW_BITS = 33


def with_rank(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add the column ``name``: each row's place in ``order``, from 0 and without gaps.

    Ranges of the order are sorted and numbered side by side. They are then stored, so that the numbers
    stay the same whichever tasks are repeated, and shifted by the sizes of the ranges before them.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(in_order.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(part).count().collect())
    firsts = accumulate(
        (sizes.get(number, 0) for number in range(max(sizes, default=0))), initial=0
    )
    return numbered.withColumn(
        name,
        F.get(int_array_literal(list(firsts)), part) + F.col(name) % (1 << _ROW_BITS),
    )


def int_array_literal(values: Sequence[int]) -> Column:
    """A constant array of integers. As one text it is planned far faster than as thousands of literals."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def count_below(ascending: Sequence[int], value: Column) -> Column:
    """How many of the constants are smaller than ``value``, by binary search."""
    table = int_array_literal(ascending)
    steps = F.array(
        *(
            F.lit(1 << bit)
            for bit in reversed(range(max(1, len(ascending).bit_length())))
        )
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(table, count + step - 1) < value, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)
