"""Control totals for verifying that text is unchanged by a CSV round trip."""

from pyspark.sql import DataFrame

_QUOTE, _BACKSLASH = "'\"'", r"'\\'"


def compute_text_totals(df: DataFrame) -> DataFrame:
    """Count rows, nulls, characters, quotes and backslashes for each column in a single scan.

    These totals detect CSV dialect mismatches that leave row counts unchanged. The character,
    quote and backslash counts are 0 for non-string columns.
    """

    def build_totals_expr(name: str, dtype: str) -> str:
        text = name if dtype == "string" else "''"

        def count_char(char: str) -> str:
            return f"coalesce(sum(length({text}) - length(replace({text}, {char}))), 0)"

        return (
            f"struct('{name}' AS column_name, count(*) AS row_count, "
            f"count_if({name} IS NULL) AS null_count, "
            f"coalesce(sum(length({text})), 0) AS char_count, "
            f"{count_char(_QUOTE)} AS quote_count, {count_char(_BACKSLASH)} AS backslash_count)"
        )

    return df.selectExpr(
        f"inline(array({', '.join(build_totals_expr(*column) for column in df.dtypes)}))"
    )
