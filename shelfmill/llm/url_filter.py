"""URL allowlist and blocklist matching with a trie of reversed host labels and path segments."""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract

from shelfmill.llm.arrays import apply_in_chunks
from shelfmill.llm.expressions import ascii_lower

ALLOW, BLOCK = "allow", "block"
# The trie is broadcast, so the total rule length is capped at about half a million hosts' worth.
MAX_RULE_CHARACTERS = 10_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sentinel key for a node's entries. It cannot collide with a host label or path segment.
_ENTRIES_KEY = "/"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Collection[UrlRule],
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict``, without a shuffle.

    The host follows the first ``://``, ends before ``/``, ``?`` or ``#``, and is ASCII-lowercased.
    The path ends before ``?`` or ``#``. The matching rule with the longest combined host and path
    takes precedence. Ties go to the longer host, and then to block rules.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes null URLs
    and URLs without ``://``, whose host and path are empty. Each row is evaluated independently,
    with no deduplication or length limit. Existing columns with the four output names are replaced.
    """
    trie_bc = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def match_rules(urls: pa.Array) -> pa.Array:
        root = trie_bc.value
        matches = [
            max(_iter_matching_rules(root, host_path), default=None)
            for host_path in urls.to_pylist()
        ]
        rule_names = pa.array([entry and entry[-1] for entry in matches], pa.string())
        verdicts = pa.array(
            [entry[-2] if entry else default for entry in matches], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    url = coalesce(col(url_column), lit(""))
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    decision = apply_in_chunks(
        match_rules, concat("host", "path"), "rule string, verdict string"
    )
    result_df = parsed_df.withColumn("rule", decision)
    return result_df.withColumns(
        {"rule": col("rule.rule"), "verdict": col("rule.verdict")}
    )


def build_trie(rules: Collection[UrlRule]) -> dict:
    """Build a trie of rules keyed by reversed host labels, then by complete path segments.

    The text after a rule's last slash is matched as a segment prefix. Prefixes are indexed by
    length, so a segment costs one lookup per distinct length, however many rules the node has.
    Entries are tuples that sort by precedence and end with the verdict and the rule name.
    """
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"the rules may have {MAX_RULE_CHARACTERS:,} characters in all"
        )
    root = {}
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a valid rule: {verdict} {host!r} {path!r}")
        host = host.encode().lower().decode()
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _ENTRIES_KEY,
            *segments,
            _ENTRIES_KEY,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        entry = (
            len(host) + len(path),
            len(host),
            verdict == BLOCK,
            verdict,
            host + path,
        )
        node[prefix] = max(entry, node.get(prefix, entry))
    return root


def _iter_matching_rules(root: dict, host_path: str) -> Iterator[tuple]:
    host, *segments = host_path.split("/")
    node = root
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _ENTRIES_KEY in node:
            yield from _iter_matching_path_rules(node[_ENTRIES_KEY], ["", *segments])


def _iter_matching_path_rules(node: dict, segments: list[str]) -> Iterator[tuple]:
    for segment in segments:
        for prefix_length, entries in node.get(_ENTRIES_KEY, {}).items():
            if entry := entries.get(segment[:prefix_length]):
                yield entry
        if (node := node.get(segment)) is None:
            return
