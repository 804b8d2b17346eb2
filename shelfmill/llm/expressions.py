"""Native Spark expressions for strings and arrays whose cost scales with input length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    concat,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

_BLOCK_SIZE = 256


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Spark does not eliminate common subexpressions in lambdas, and would recompute it per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    start = lit(start)
    return when(start < stop, sequence(start, stop - 1)).otherwise(
        array().cast("array<int>")
    )


def elements(values: Column, start: Column, stop: Column) -> Column:
    """Return ``values[start:stop]``, avoiding the full array copy ``slice`` makes in a lambda."""
    return transform(index_range(start, stop), lambda index: values[index])


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Appending to an array copies it, so sums are computed within small blocks and then across them.
    """

    def scan_blocks(numbers: Column) -> Column:
        def scan_block(index: Column) -> Column:
            stop = least((index + 1) * _BLOCK_SIZE, size(numbers))
            return _sequential_prefix_sums(elements(numbers, index * _BLOCK_SIZE, stop))

        return transform(
            index_range(0, ceil(size(numbers) / _BLOCK_SIZE).cast("int")), scan_block
        )

    def combine_blocks(blocks: Column) -> Column:
        def add_block_offsets(running_totals: Column) -> Column:
            return zip_with(
                blocks,
                running_totals,
                lambda sums, total: transform(
                    sums, lambda s: s + total - _last_or_zero(sums)
                ),
            )

        return flatten(
            let(
                _sequential_prefix_sums(transform(blocks, _last_or_zero)),
                add_block_offsets,
            )
        )

    return let(let(values, scan_blocks), combine_blocks)


def _last_or_zero(sums: Column) -> Column:
    return coalesce(try_element_at(sums, lit(-1)), lit(0))


def _sequential_prefix_sums(numbers: Column) -> Column:
    empty_array = array().cast("array<int>")
    return aggregate(
        numbers,
        empty_array,
        lambda sums, n: concat(sums, array(_last_or_zero(sums) + n)),
    )
