"""Lenient number and date parsers that return null for malformed input instead of failing the job.

A regex defines what each parser accepts, regardless of the session's ANSI and parser settings.
"""

AMOUNT_TYPE = "decimal(18,2)"

_PADDING = r"[\x00-\x20]*+"
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
# Longer exponents fit no supported type, and rescaling such a number can take minutes.
_EXPONENT = r"(?:[eE][+-]?+0*\d{1,5})?"
_YEAR = r"(?!0000)\d{4}"
# For ASCII strings up to this length, the cast already rejects everything the regex would.
_SHORT_AMOUNT_LENGTH = 8


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{_PADDING}{pattern}{_PADDING}\z'"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"if({_matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def whole_number(text: str) -> str:
    """Parse a 32-bit integer, truncating fractions (``9.6`` becomes 9). Overflow returns null."""
    has_integer_part = _matches(text, r"[+-]?+\d++\.?+\d*+")
    is_fraction = _matches(text, r"[+-]?+\.\d++")
    return (
        f"CASE WHEN {has_integer_part} THEN try_cast(substring_index({text}, '.', 1) AS int) "
        f"WHEN {is_fraction} THEN 0 END"
    )


def amount(text: str) -> str:
    """Parse a monetary amount, rounding half away from zero to the cent. Overflow returns null."""
    return _cast_if_matches(text, _NUMBER + _EXPONENT, AMOUNT_TYPE)


def bulk_amount(text: str) -> str:
    """Parse like ``amount``, trading more generated code for a lower per-value cost.

    Nearly all amounts are short enough to skip the regex, which is more expensive than the cast.
    """
    is_short_ascii = (
        f"octet_length({text}) <= least(length({text}), {_SHORT_AMOUNT_LENGTH})"
    )
    is_well_formed = _matches(text, _NUMBER + _EXPONENT)
    return f"if({is_short_ascii} OR {is_well_formed}, try_cast({text} AS {AMOUNT_TYPE}), NULL)"


def real_number(text: str) -> str:
    """Parse a finite double. ``NaN``, ``Infinity`` and overflow return null."""
    value = _cast_if_matches(text, _NUMBER + _EXPONENT, "double")
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def strict_date(text: str) -> str:
    """Parse a date formatted exactly as ``yyyy-MM-dd``."""
    return _cast_if_matches(text, _YEAR + r"-\d\d-\d\d", "date")


def loose_date(text: str) -> str:
    """Parse a date whose month and day may be unpadded or missing, ignoring any time component."""
    return _cast_if_matches(text, _YEAR + r"(?:-\d\d?(?:-\d\d?(?s:[ T].*)?)?)?", "date")


def date_from_parts(year: str, month: str, day: str) -> str:
    """Build a date from numeric or string parts; null if invalid or the year is not four digits."""
    parts = [whole_number(f"CAST({part} AS string)") for part in (year, month, day)]
    return loose_date("concat({}, '-', {}, '-', {})".format(*parts))
