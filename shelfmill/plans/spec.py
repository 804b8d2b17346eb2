"""Types for declaring the schema and validation rules of a Silver table.

A single spec drives cleansing, quarantine, quality reports and the join types of the extracts,
which keeps them consistent.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, StrEnum, auto

from shelfmill.functions.parsing import AMOUNT_TYPE

# Reason codes for rejected rows.
NULL_KEY = "null_key"
NEGATIVE = "negative"
BAD_ORDER = "bad_order"
DUPLICATE = "duplicate"


class FieldType(Enum):
    """Logical type that determines how a raw value is parsed."""

    KEY = auto()
    TEXT = auto()
    INTEGER = auto()
    AMOUNT = auto()
    REAL = auto()
    DATE = auto()
    LOOSE_DATE = auto()
    FLAG = auto()


SQL_TYPES = {
    FieldType.KEY: "string",
    FieldType.TEXT: "string",
    FieldType.INTEGER: "int",
    FieldType.AMOUNT: AMOUNT_TYPE,
    FieldType.REAL: "double",
    FieldType.DATE: "date",
    FieldType.LOOSE_DATE: "date",
    FieldType.FLAG: "boolean",
}


class FillStrategy(StrEnum):
    """Imputation strategy for null measures."""

    ZERO = "zero"
    MEAN = "mean"


@dataclass(frozen=True)
class Field:
    """Definition of a column in a Silver table.

    Attributes:
        required: Drop rows where the value is null.
        filled: Impute nulls before validation rules are applied.
        non_negative: Drop rows where the value is negative.
        dimension: The name of the table that a foreign key references.
        renamed_from: The source column name, if different.
        formula: A SQL expression over the source columns, if the column is derived.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    required: bool = False
    filled: bool = False
    non_negative: bool = False
    dimension: str | None = None
    renamed_from: str | None = None
    formula: str | None = None

    @property
    def source(self) -> str:
        return self.renamed_from or self.name

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]


@dataclass(frozen=True)
class ValidationRule:
    """A row check applied after casting and imputation, with failures reported on ``column``.

    Attributes:
        condition: A SQL predicate with column names in braces, such as ``{low} < {high}``. A null
            result counts as a failure.
    """

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    """Definition of a Silver table.

    Attributes:
        fields: The columns in order. A dimension's key comes first.
        checks: Cross-column validation rules.
        unique_by: The columns to deduplicate on.
        precedence: Ordering expressions for deduplication. The row that sorts highest is kept.
        made_from: The source table name, if this table is derived from another.
        line_key: For a fact table, its ticket or order number and its item key.
        file_limit: The maximum number of Parquet output files.
    """

    name: str
    fields: tuple[Field, ...]
    checks: tuple[ValidationRule, ...] = ()
    unique_by: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    made_from: str | None = None
    line_key: tuple[str, str] | None = None
    fill: FillStrategy = FillStrategy.ZERO
    file_limit: int | None = None

    def __post_init__(self) -> None:
        if self.file_limit is not None and self.file_limit < 1:
            raise ValueError(f"the file limit of {self.name} must be at least 1")

    @property
    def source(self) -> str:
        return self.made_from or self.name

    @property
    def is_fact(self) -> bool:
        return self.line_key is not None

    @property
    def works_row_by_row(self) -> bool:
        """Whether the table is cleansed and written in one pass, without a shuffle."""
        return (
            not (self.unique_by or self.file_limit) and self.fill is FillStrategy.ZERO
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> tuple[str, ...]:
        """The logical primary key columns. Source data may still contain duplicate keys."""
        return self.line_key or (self.fields[0].name,)

    @property
    def event_date_key(self) -> str:
        """For a fact table, the date key of the sale or return."""
        return next(
            field.name for field in self.fields if field.dimension == "date_dim"
        )

    @property
    def key_columns(self) -> list[str]:
        """All surrogate keys and ticket or order numbers."""
        return [field.name for field in self.fields if field.kind is FieldType.KEY]

    @property
    def column_types(self) -> dict[str, str]:
        """The output columns, in order, mapped to their SQL types."""
        return {field.name: field.sql_type for field in self.fields}

    @property
    def rules(self) -> list[ValidationRule]:
        """All validation rules that a row must pass."""
        not_null_rules = [
            ValidationRule(NULL_KEY, field.name, f"{{{field.name}}} IS NOT NULL")
            for field in self.fields
            if field.required
        ]
        non_negative_rules = [
            ValidationRule(NEGATIVE, field.name, f"{{{field.name}}} >= 0")
            for field in self.fields
            if field.non_negative
        ]
        return [*not_null_rules, *non_negative_rules, *self.checks]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
