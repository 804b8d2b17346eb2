"""SQL expression helpers shared across reports."""

TOTAL_TYPE = "decimal(28,2)"
UNKNOWN_MONTH = "unknown"


def total(amount: str) -> str:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def month_label(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return f"coalesce(left(CAST({date_expr} AS string), 7), '{UNKNOWN_MONTH}')"
