"""Transform source rows into Silver rows: cast, fill nulls, validate and deduplicate.

Bronze text and typed Parquet produce the same rows. Apart from deduplication and mean imputation,
every step works row by row and therefore also supports streaming DataFrames.
"""

from __future__ import annotations

import uuid
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

from shelfmill.functions import parsing
from shelfmill.functions.text import as_text
from shelfmill.operators.dedupe import deduplicate_by_key
from shelfmill.plans.spec import (
    NEGATIVE,
    Field,
    FillStrategy,
    FieldType,
    ValidationRule,
    TableSpec,
)

# Maps each parsed field type to its string parser and the source types that only need a cast.
_PARSERS_BY_KIND = {
    FieldType.INTEGER: (parsing.whole_number, (IntegralType, DecimalType)),
    FieldType.AMOUNT: (parsing.amount, (IntegralType, DecimalType)),
    FieldType.REAL: (parsing.real_number, (IntegralType, DecimalType)),
    FieldType.DATE: (parsing.strict_date, (DateType,)),
    FieldType.LOOSE_DATE: (parsing.loose_date, (DateType,)),
}

_MAX_FUSED_PARSERS = 8

# Enough precision to divide a 38-digit sum by a row count and round correctly to the cent.
_DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


class Cleanser:
    """Applies a table spec to a source DataFrame.

    Values and rules are SQL expressions over the source columns. Rows are filtered before casting,
    so required-key filters are pushed down to the Parquet scan and dropped rows are never parsed.

    Methods that return typed rows accept ``extra_exprs`` to select after the table's own columns,
    and a ``key_type``: ``string`` as published in Silver, or ``bigint`` for computation.
    """

    def __init__(self, rows: DataFrame, spec: TableSpec) -> None:
        self.rows = rows
        self.spec = spec
        self._delivered = {column.name: column for column in rows.schema}
        required = [field.source for field in spec.fields if not field.formula]
        if missing := [name for name in required if name not in self._delivered]:
            raise ValueError(
                f"the delivery of {spec.name} lacks the columns {', '.join(missing)}"
            )

    def typed(self, *extra_exprs: str, key_type: str = "string") -> DataFrame:
        """Return all rows, with types cast and nulls filled."""
        return self._project(self.rows, extra_exprs, key_type)

    def valid(self, *extra_exprs: str, key_type: str = "string") -> DataFrame:
        """Return the rows that pass every validation rule, with types cast and nulls filled."""
        return self._project(self._where(self.is_valid), extra_exprs, key_type)

    def standardised(self, *extra_exprs: str, key_type: str = "string") -> DataFrame:
        """Return the Silver rows: valid rows, deduplicated on the table's unique key, if any."""
        if not self.spec.unique_by:
            return self.valid(*extra_exprs, key_type=key_type)
        # Compare keys as strings so that the retained row does not depend on the key type.
        deduplicated = deduplicate_by_key(
            self.valid(*extra_exprs), self.spec.unique_by, self.spec.precedence
        )
        return cast_keys(deduplicated, self.spec, key_type)

    def rejected(self) -> DataFrame:
        """Return the raw rows that fail validation, with their sorted ``failed_columns``."""
        by_column = attrgetter("column")
        failure_exprs = [
            f"if({' OR '.join(map(self.breaks, rules))}, '{column}', NULL)"
            for column, rules in groupby(
                sorted(self.spec.rules, key=by_column), by_column
            )
        ]
        return self._where(f"({self.is_valid}) IS NOT TRUE").selectExpr(
            "*",
            f"concat_ws(',', {', '.join(failure_exprs) or 'NULL'}) AS failed_columns",
        )

    @cached_property
    def is_valid(self) -> str:
        """A SQL predicate that is true if a row passes all rules, and false or null otherwise."""
        return " AND ".join(map(self._meets, self.spec.rules)) or "true"

    def breaks(self, rule: ValidationRule) -> str:
        """Build a predicate: true if the cast and filled row fails the rule, else false or null."""
        return self._quick_sign_check(rule) or f"({self._meets(rule)} IS NOT TRUE)"

    def is_parsed(self, field: Field) -> bool:
        """Return whether the field is a number or date whose source column is a string."""
        if field.formula or field.kind not in _PARSERS_BY_KIND:
            return False
        return isinstance(self._delivered[field.source].dataType, StringType)

    def read(self, field: Field) -> str:
        """Build the field's SQL expression before filling; missing or malformed values are null."""
        if field.formula:
            return field.formula
        column = self._delivered[field.source]
        if field.kind is FieldType.KEY and isinstance(column.dataType, IntegralType):
            return column.name
        if field.kind not in _PARSERS_BY_KIND:
            return as_text(column)
        parser, castable_types = _PARSERS_BY_KIND[field.kind]
        if isinstance(column.dataType, castable_types):
            return f"try_cast({column.name} AS {field.sql_type})"
        text = column.name if self.is_parsed(field) else as_text(column)
        return (
            parsing.bulk_amount(text)
            if field.kind is FieldType.AMOUNT
            else parser(text)
        )

    def _meets(self, rule: ValidationRule) -> str:
        if is_negative := self._quick_sign_check(rule):
            return f"({is_negative} IS NOT TRUE)"
        return f"({rule.condition.format_map(self._values)})"

    def _quick_sign_check(self, rule: ValidationRule) -> str | None:
        """Build a fast path for ``breaks``, if applicable, that only parses strings with a minus."""
        field = self.spec.field(rule.column)
        fill_is_valid = field.filled and self._fills[field.name] >= 0
        if not (rule.name == NEGATIVE and self.is_parsed(field) and fill_is_valid):
            return None
        parser, _ = _PARSERS_BY_KIND[field.kind]
        return f"if(contains({field.source}, '-'), {parser(field.source)} < 0, NULL)"

    def _where(self, condition: str) -> DataFrame:
        """Filter the source rows, adding a whole-stage codegen boundary for wide text tables.

        Fused with the downstream parsers, the filter would generate a method too large for the JVM
        to compile. Spark does not fuse across an observed metric, which has negligible overhead.
        """
        filtered = self.rows.filter(condition)
        if sum(map(self.is_parsed, self.spec.fields)) <= _MAX_FUSED_PARSERS:
            return filtered
        return filtered.observe(
            f"{self.spec.name}-{uuid.uuid4().hex}", F.count("*").alias("rows")
        )

    def _project(
        self, rows: DataFrame, extra_exprs: tuple[str, ...], key_type: str
    ) -> DataFrame:
        exprs = dict(self._values)
        for name in self.spec.key_columns:
            exprs[name] = _cast_key(exprs[name], key_type)
        return rows.selectExpr(
            *(f"{expr} AS {name}" for name, expr in exprs.items()), *extra_exprs
        )

    @cached_property
    def _values(self) -> dict[str, str]:
        exprs = {field.name: f"({self.read(field)})" for field in self.spec.fields}
        for name, fill_value in self._fills.items():
            sql_type = self.spec.field(name).sql_type
            exprs[name] = f"coalesce({exprs[name]}, CAST('{fill_value}' AS {sql_type}))"
        return exprs

    @cached_property
    def _fills(self) -> dict[str, Decimal | float | int]:
        """Fill values for missing measures. Mean imputation needs an extra pass over the source."""
        fields = [field for field in self.spec.fields if field.filled]
        if self.spec.fill is FillStrategy.ZERO or not fields:
            return {field.name: 0 for field in fields}
        parsed = self.rows.selectExpr(*(f"{self.read(f)} AS {f.name}" for f in fields))
        totals = parsed.selectExpr(
            *(f"struct(sum({f.name}), count({f.name}))" for f in fields)
        )
        return {
            field.name: _exact_mean(field, *stats)
            for field, stats in zip(fields, totals.first())
        }


def _exact_mean(
    field: Field, value_sum: Decimal | float | int, count: int
) -> Decimal | float | int:
    """Return the exact mean, rounding amounts to the cent and truncating integers; 0 if empty."""
    if not count:
        return 0
    mean = _DECIMAL_CONTEXT.divide(Decimal(value_sum), count)
    if field.kind is FieldType.AMOUNT:
        return _DECIMAL_CONTEXT.quantize(mean, Decimal("0.01"))
    return int(mean) if field.kind is FieldType.INTEGER else float(mean)


def _cast_key(expr: str, key_type: str) -> str:
    return (
        f"string({expr})" if key_type == "string" else f"try_cast({expr} AS {key_type})"
    )


def cast_keys(rows: DataFrame, spec: TableSpec, key_type: str) -> DataFrame:
    """Cast the string key columns of Silver rows to ``key_type``."""
    if key_type == "string":
        return rows
    casts = {
        name: f"{_cast_key(name, key_type)} AS {name}" for name in spec.key_columns
    }
    return rows.selectExpr(*(casts.get(name, name) for name in rows.columns))
