"""URL allowlist and blocklist filtering by longest match in a trie of host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    translate,
    when,
)

from touchline.llm.frames import column

ALLOW, BLOCK = "allow", "block"

# Every Python worker holds a copy of the trie. At about 250 bytes per node, this caps it at roughly 500 MB.
MAX_TRIE_NODES = 2_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A node maps each host label and each "/segment" to its child. A rule's last segment is a prefix, indexed by
# its length: ``node[length][prefix]`` holds ``(rule, is_block)``.
Trie = dict
_PREFIX_LENGTHS_KEY = None


def filter_urls(
    pages: DataFrame,
    allowlist: Iterable[str],
    blocklist: Iterable[str],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the longest matching rule) and ``verdict``.

    A rule such as ``example.org/en/1`` matches that host and all its subdomains if the path starts with ``/en/1``.
    A rule without a slash matches every path. The longest match applies, and block rules take precedence on ties.
    If nothing matches, the rule is null and the verdict is ``default``. A URL that is null or has no ``://`` has an
    empty host and path. Rows are evaluated independently, without a shuffle, so duplicates are kept.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, got {default!r}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(allowlist, blocklist))

    @arrow_udf("rule string, blocks boolean")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            longest_match(trie.value, *parts)
            for parts in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        ]
        return pa.array(matches, pa.struct({"rule": pa.string(), "blocks": pa.bool_()}))

    host = extract_host(column(url_col))
    path = extract_path(column(url_col))
    match = match_rules(host, path)
    verdict = when(match.blocks, BLOCK).when(~match.blocks, ALLOW).otherwise(default)
    return pages.withColumns(
        {"host": host, "path": path, "rule": match.rule, "verdict": verdict}
    )


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def build_trie(allowlist: Iterable[str], blocklist: Iterable[str]) -> Trie:
    """Build the rule trie. Raise ``ValueError`` instead of truncating if it exceeds ``MAX_TRIE_NODES``."""
    root: Trie = {}
    node_count = 0
    for rules, is_block in ((allowlist, False), (blocklist, True)):
        for rule in rules:
            host, slash, path = rule.partition("/")
            if not host:
                raise ValueError(f"the rule {rule!r} names no host")
            *segments, prefix = _path_segments(slash + path)
            node = root
            for key in _reversed_host_labels(host.translate(_LOWER_CASE)) + segments:
                node_count += key not in node
                node = node.setdefault(key, {})
            node.setdefault(len(prefix), {})[prefix] = rule, is_block
            node[_PREFIX_LENGTHS_KEY] = tuple(
                {*node.get(_PREFIX_LENGTHS_KEY, ()), len(prefix)}
            )
            node_count += 1
            if node_count > MAX_TRIE_NODES:
                raise ValueError(
                    f"the rules need more than {MAX_TRIE_NODES} nodes, which is too much to broadcast"
                )
    return root


def longest_match(trie: Trie, host: str, path: str) -> tuple[str, bool] | None:
    """Return ``(rule, is_block)`` for the longest rule matching the host and path, or None if there is no match."""
    return max(
        _iter_matching_rules(trie, host, path),
        key=lambda match: (len(match[0]), match[1], match[0]),
        default=None,
    )


def _iter_matching_rules(
    trie: Trie, host: str, path: str
) -> Iterator[tuple[str, bool]]:
    segments, host_node = _path_segments(path), trie
    for label in _reversed_host_labels(host):
        if (host_node := host_node.get(label)) is None:
            return
        node = host_node
        for segment in segments:
            for length in node.get(_PREFIX_LENGTHS_KEY, ()):
                if match := node[length].get(segment[:length]):
                    yield match
            if not segment or (node := node.get(segment)) is None:
                break


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1]


def _path_segments(path: str) -> list[str]:
    return [f"/{segment}" for segment in path.split("/")[1:]] or [""]
