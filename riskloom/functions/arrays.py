"""Expressions over sorted arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_at_or_below(sorted_array: Column, key: Column, max_size: int) -> Column:
    """Count elements <= ``key`` by binary search in a sorted array of up to ``max_size`` items."""
    strides = lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def advance(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return when(get(sorted_array, candidate - 1) <= key, candidate).otherwise(
            position
        )

    return aggregate(strides.cast("array<int>"), lit(0), advance)
