"""String and array column expressions that run entirely in the JVM."""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Otherwise Spark re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def is_in_set(text: Column, choices: Iterable[str]) -> Column:
    """Check whether a string is in ``choices``, which Spark evaluates as a set lookup."""
    return text.isin(sorted(choices))


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``; empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column) -> Column:
    """Sum an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _prefix_scan(values, operator.add)


def running_maxima(values: Column) -> Column:
    """Return the inclusive cumulative maximum of an array."""
    return _prefix_scan(values, greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) by doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(arr: Column) -> Column:
        return aggregate(indices(ceil(log2(size(arr))).cast("int")), arr, scan_step)

    return let(values.cast("array<int>"), scan)


def merged_spans(spans: Column) -> Column:
    """Merge structs with ``start`` and an exclusive ``end`` into sorted, disjoint spans."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        last_idx = size(ends) - 1
        new_ends = F.filter(
            ends, lambda end, i: (i == last_idx) | (get(starts, i + 1) > end)
        )
        return zip_with(
            new_starts, new_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    bounds = (sort_array(spans[edge]).alias(f"{edge}s") for edge in ("start", "end"))
    return let(struct(*bounds), merge)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text. Spans must be sorted, disjoint code point ranges."""

    def split_around_spans(span_array: Column) -> Column:
        starts = concat(array(lit(0)), span_array["end"])
        ends = concat(span_array["start"], array(length(text)))
        return zip_with(
            starts, ends, lambda start, end: substr(text, start + 1, end - start)
        )

    return array_join(let(spans, split_around_spans), replacement)
