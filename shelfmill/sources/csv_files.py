"""CSV I/O for the Bronze and Gold layers: RFC 4180 with a header and ``\\n`` line endings.

Commas, quotes, backslashes and line breaks inside values round-trip unchanged. Leading and
trailing whitespace and control characters are trimmed on write, and empty strings are read as
null. A record with too few or too many fields fails the read.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

# Output compression: any codec supported by Spark's CSV writer, or "none".
COMPRESSION_SETTING = "spark.shelfmill.csvCompression"
DEFAULT_COMPRESSION = "gzip"

_DIALECT = {
    "header": "true",
    "escape": '"',
    # This defaults to NUL, in which case a NUL next to a quote would split the value.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    # On numeric data, higher gzip levels are much slower and save little space.
    "zlib.compress.level": "BEST_SPEED",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    # Fail if the header does not match the schema, instead of misaligning columns.
    "enforceSchema": "false",
    # Spark validates a record's field count only when it parses every column.
    "mode": "FAILFAST",
    "columnPruning": "false",
}


class Dialect(StrEnum):
    """Quote escaping style: doubled quotes (RFC 4180) or a backslash (Spark's default)."""

    RFC_4180 = "rfc4180"
    BACKSLASH = "backslash"

    @property
    def options(self) -> dict[str, str | None]:
        """Reader options for externally written files, with line endings auto-detected."""
        escape = "\\" if self is Dialect.BACKSLASH else '"'
        return {"escape": escape, "charToEscapeQuoteEscaping": escape, "lineSep": None}


def get_compression_codec(spark: SparkSession) -> str:
    """Return the codec for new Bronze and Gold files. Readers infer it from the file extension."""
    return spark.conf.get(COMPRESSION_SETTING, DEFAULT_COMPRESSION)


def write_csv(
    df: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    mode: str = "errorifexists",
    compression: str = "none",
) -> None:
    """Write a DataFrame as CSV to a new folder, or to an existing one with mode ``append``."""
    writer = df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.save(folder, format="csv", mode=mode, compression=compression)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    dialect: Dialect | None = None,
) -> DataFrame:
    """Read a CSV folder. Without a schema, all columns are strings named from the header."""
    options = READ_OPTIONS | (dialect.options if dialect else {})
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.read.load(folder, format="csv", schema=schema, **reader_options)
