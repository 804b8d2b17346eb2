"""Finding and redacting secrets by patterns and randomness tests, with built-in functions only.

Three patterns find what is known to be a secret. Beyond them, every long token is a candidate,
and is cleared only if the tests of ``randomness`` discover structure in it. A false discovery
thus lets a random token go free, and the Benjamini-Hochberg procedure bounds the expected share of
these among all cleared tokens of the corpus. It is applied to each encoding and class of lengths
apart. Longer tokens show structure more plainly, so their level is stricter.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode_outer,
    floor,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log10,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shelfmill.llm.expressions import elements, let, prefix_sums
from shelfmill.llm.randomness import assess_randomness

# The kinds of span, in the order that breaks ties between equal starts.
SECRET_KINDS = ("assign", "access", "hex", "random")
MIN_TOKEN_LENGTH = 20

_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_TOKEN_PATTERN = rf"(?<![\w+/-])[\w+/-]{{{MIN_TOKEN_LENGTH},}}"

# P-values are counted in bins of an eighth of a decade, and all below 1e-12 share the last.
_BINS_PER_DECADE = 8
_LAST_BIN = 12 * _BINS_PER_DECADE


@dataclass(frozen=True)
class SecretScanner:
    """Column functions over texts. Each row is scanned by itself, so no other column matters.

    Attributes:
        cutoffs: By encoding and class of lengths, the bin from which on a p-value clears a token.
        rate: The false discovery rate for the shortest tokens.
    """

    cutoffs: Mapping[str, int]
    rate: float

    @classmethod
    def fit(
        cls, documents: DataFrame, text_column: str = "text", rate: float = 0.01
    ) -> "SecretScanner":
        """Set the cutoffs from a histogram of the p-values of all tokens, repeats included.

        One row for each encoding and doubling of the length is collected. Where a table has no
        such token, as an empty one, a later token is tested at the level by itself.
        """
        tokens = explode_outer(regexp_extract_all(text_column, lit(_TOKEN_PATTERN), 0))
        tested = (
            documents.select(tokens.alias("token"))
            .filter("token IS NOT NULL")
            .select(inline(array(_score_token(col("token"), rate))))
        )
        histogram = tested.groupBy("stratum", "level", "bin").count()
        stratum = Window.partitionBy("stratum")
        as_small = F.sum("count").over(stratum.orderBy(desc("bin")))
        allowed = col("level") * as_small / F.sum("count").over(stratum)
        passing = when(_bin_upper_edge(col("bin")) <= allowed, col("bin"))
        cutoffs = (
            histogram.select("stratum", passing.otherwise(_LAST_BIN + 1).alias("bin"))
            .groupBy("stratum")
            .min("bin")
        )
        return cls(dict(cutoffs.collect()), rate)

    def spans(self, text: Column) -> Column:
        """The secrets of a whole text as ``kind``, ``start`` and ``end``, ordered by start.

        Places count code points from 0, without the end. An ``assign`` span runs from the keyword
        through the value. Spans of different kinds may overlap, but a ``random`` one is left out
        if the span before covers it. Null and empty texts have no spans.
        """
        text = coalesce(text, lit(""))
        found = concat(
            _find_match_spans(
                text, "assign", _ASSIGNMENT_PATTERN, _has_min_value_length
            ),
            _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", _HEX_PATTERN),
            _find_match_spans(text, "random", _TOKEN_PATTERN, self._looks_random),
        )

        def named(span: Column) -> Column:
            kind = lit(list(SECRET_KINDS))[span["kind"]].alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        return transform(let(sort_array(found), _drop_covered_tokens), named)

    def redact(self, text: Column, marker: str = "[SECRET]") -> Column:
        """The text with one marker for each group of overlapping spans. Null stays null."""

        def rewritten(spans: Column) -> Column:
            starts = concat(spans["start"], array(length(text)))
            ends = concat(array(lit(0)), sort_array(spans["end"]))
            between = zip_with(ends, starts, lambda end, start: array(end, start))
            gaps = F.filter(between, lambda gap: gap[0] <= gap[1])

            def kept(characters: Column) -> Column:
                parts = transform(
                    gaps, lambda gap: elements(characters, gap[0], gap[1])
                )
                return array_join(
                    transform(parts, lambda part: array_join(part, "")), marker
                )

            return when(size(spans) > 0, let(split(text, ""), kept)).otherwise(text)

        return let(self.spans(text), rewritten)

    def _looks_random(self, token: Column) -> Column:
        entries = map(lit, chain.from_iterable(self.cutoffs.items()))
        cutoffs = create_map(*entries).cast("map<string, int>")

        def not_cleared(test: Column) -> Column:
            by_itself = _bin_upper_edge(test["bin"]) > test["level"]
            return coalesce(
                test["bin"] < try_element_at(cutoffs, test["stratum"]), by_itself
            )

        return let(_score_token(token, self.rate), not_cleared)


def _score_token(token: Column, rate: float) -> Column:
    """A token's ``stratum``, the ``level`` of that stratum, and the ``bin`` of its p-value."""
    doublings = floor(log2(octet_length(token) / MIN_TOKEN_LENGTH))

    def described(test: Column) -> Column:
        bin_number = floor(-_BINS_PER_DECADE * log10(test["p_value"]))
        return struct(
            concat_ws("/", test["encoding"], doublings).alias("stratum"),
            (rate / 2**doublings).alias("level"),
            least(bin_number, lit(_LAST_BIN)).cast("int").alias("bin"),
        )

    return let(assess_randomness(token), described)


def _bin_upper_edge(bin_number: Column) -> Column:
    return 10 ** (-bin_number / _BINS_PER_DECADE)


def _has_min_value_length(match: Column) -> Column:
    return (
        length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """The accepted ones among a pattern's leftmost matches, placed by the lengths before them."""

    def placed(matches: Column) -> Column:
        def span(match: Column, end: Column) -> Column:
            start = end - length(match)
            order = lit(SECRET_KINDS.index(kind))
            found = struct(start.alias("start"), order.alias("kind"), end.alias("end"))
            return when(accept(match), found) if accept else found

        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = F.filter(zip_with(matches, prefix_sums(steps), span), isnotnull)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def _drop_covered_tokens(spans: Column) -> Column:
    """Drop each random token that lies within the span just before it."""

    def is_new(span: Column, place: Column) -> Column:
        reach = coalesce(get(spans, place - 1)["end"], lit(0))
        return (span["kind"] != SECRET_KINDS.index("random")) | (span["end"] > reach)

    return F.filter(spans, is_new)
