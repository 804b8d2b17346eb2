"""Helpers for converting values to the plain strings stored in the Bronze layer."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

# Control characters and space (U+0000 to U+0020).
_TRIM_CHARS = "".join(f"\\u{code:04x}" for code in range(0x21))
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Metadata key that marks a column as already trimmed.
_TRIMMED_METADATA_KEY = "trimmed"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def build_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )


def bronze_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema, marked as trimmed at ingestion so later jobs skip trimming."""
    return StructType(
        [
            StructField(name, StringType(), True, {_TRIMMED_METADATA_KEY: True})
            for name in columns
        ]
    )


def trimmed(text: str) -> str:
    """Trim surrounding spaces and control characters, returning null if the result is empty."""
    return f"nullif(btrim({text}, '{_TRIM_CHARS}'), '')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}')"


def as_text(column: StructField) -> str:
    """Convert a column of any scalar type to a plain string.

    Tools without nullable integers export keys as floating point. The trailing ``.0`` is dropped
    from whole values so that they match the same key exported as an integer.
    """
    value = quoted(column.name)
    if isinstance(column.dataType, StringType):
        return value if column.metadata.get(_TRIMMED_METADATA_KEY) else trimmed(value)
    if isinstance(column.dataType, (FloatType, DoubleType)):
        int_value = f"try_cast({value} AS bigint)"
        return f"if({value} = {int_value}, CAST({int_value} AS string), CAST({value} AS string))"
    return f"CAST({value} AS string)"
