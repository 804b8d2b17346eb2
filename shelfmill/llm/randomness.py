"""A battery of tests for whether a token was drawn at random, as built-in expressions."""

from collections.abc import Callable
from math import sqrt, tau
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    cbrt,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    octet_length,
    position,
    replace,
    signum,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfmill.llm.expressions import index_range, let


class Encoding(NamedTuple):
    """A way to spell random bits: what its tokens look like, and its alphabet by class."""

    name: str
    pattern: str
    classes: tuple[str, ...]


# From the narrowest to the widest. Tokens of letters alone count as base62, where a word or name
# gives itself away by lacking digits and, mostly, the other case.
ENCODINGS = (
    Encoding("decimal", r"[0-9]+", (digits[:5], digits[5:])),
    Encoding("hex", r"(?=.*[0-9])[0-9a-f]+", (digits, "abcdef")),
    Encoding("upper hex", r"(?=.*[0-9])[0-9A-F]+", (digits, "ABCDEF")),
    Encoding("base32", r"(?=.*[2-7])[2-7A-Z]+", ("234567", ascii_uppercase)),
    Encoding("base36", r"(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    Encoding("upper base36", r"(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    Encoding("base62", r"[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", r".*", (digits, ascii_uppercase, ascii_lowercase, "+/")),
)


def assess_randomness(token: Column) -> Column:
    """The inferred ``encoding`` of a token, and the ``p_value`` of its being random in it.

    The token has two or more of the characters of base64, in either variant. Four tests are made:
    chi-squared uniformity of its symbols, and of their classes; runs in the alphabet's upper and
    lower half; and serial correlation. Their least p-value is corrected by Bonferroni's rule.
    """

    def battery(spelling: Column, encoding: Column) -> Column:
        alphabet = encoding["alphabet"]

        def least_p_value(symbols: Column) -> Column:
            size = F.length(alphabet)
            one_sided = greatest(
                _symbol_uniformity(spelling, alphabet),
                _class_uniformity(spelling, encoding),
            )
            two_sided = greatest(
                F.abs(_runs_test_z_score(symbols, size)),
                F.abs(_serial_correlation_z_score(symbols, size)),
            )
            return least(
                _normal_upper_tail(one_sided), 2 * _normal_upper_tail(two_sided)
            )

        symbols = transform(
            split(spelling, ""), lambda one: position(one, alphabet) - 1
        )
        p_value = least(4 * let(symbols, least_p_value), lit(1.0))
        return struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    return let(
        translate(token, "-_", "+/"),
        lambda spelling: let(
            _infer_encoding(spelling), lambda encoding: battery(spelling, encoding)
        ),
    )


def _infer_encoding(spelling: Column) -> Column:
    def described(encoding: Encoding) -> Column:
        return struct(
            lit(encoding.name).alias("name"),
            lit("".join(encoding.classes)).alias("alphabet"),
            lit(list(encoding.classes)).alias("classes"),
        )

    fitting = (
        when(spelling.rlike(f"^{one.pattern}$"), described(one)) for one in ENCODINGS
    )
    return coalesce(*fitting)


def _symbol_uniformity(spelling: Column, alphabet: Column) -> Column:
    cells = split(alphabet, "")
    return _chi_squared(spelling, cells, alphabet, lambda cell: replace(spelling, cell))


def _class_uniformity(spelling: Column, encoding: Column) -> Column:
    def without(cell: Column) -> Column:
        return call_function("translate", spelling, cell, lit(""))

    return _chi_squared(spelling, encoding["classes"], encoding["alphabet"], without)


def _chi_squared(
    spelling: Column,
    cells: Column,
    alphabet: Column,
    without: Callable[[Column], Column],
) -> Column:
    """Pearson's statistic over parts of the alphabet, as a normal score (Wilson and Hilferty)."""
    length = octet_length(spelling)

    def add_cell(total: Column, cell: Column) -> Column:
        expected = F.length(cell) / F.length(alphabet) * length
        return total + (length - octet_length(without(cell)) - expected) ** 2 / expected

    freedom = F.size(cells) - 1
    variance = 2 / (9 * freedom)
    statistic = aggregate(cells, lit(0.0), add_cell)
    return (cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance)


def _runs_test_z_score(symbols: Column, size: Column) -> Column:
    """The normal score of the number of runs in one half of the alphabet."""
    return _adjacent_pair_z_score(
        symbols, lambda symbol: signum(symbol - (size - 1) / 2)
    )


def _serial_correlation_z_score(symbols: Column, size: Column) -> Column:
    """The normal score of the correlation between each symbol and the next."""
    deviation = F.sqrt((size * size - 1) / 12)
    return _adjacent_pair_z_score(
        symbols, lambda symbol: (symbol - (size - 1) / 2) / deviation
    )


def _adjacent_pair_z_score(
    symbols: Column, standardised: Callable[[Column], Column]
) -> Column:
    def add_pair(total: Column, place: Column) -> Column:
        return total + standardised(symbols[place - 1]) * standardised(symbols[place])

    pairs = F.size(symbols) - 1
    return aggregate(index_range(1, F.size(symbols)), lit(0.0), add_pair) / F.sqrt(
        pairs
    )


def _normal_upper_tail(score: Column) -> Column:
    """The chance of a higher normal score, within 0.3 % (Börjesson and Sundberg, 1979)."""

    def tail(z: Column) -> Column:
        density = exp(-z * z / 2) / sqrt(tau)
        return density / (0.661 * z + 0.339 * F.sqrt(z * z + 5.51))

    return let(greatest(score, lit(0.0)), tail)
