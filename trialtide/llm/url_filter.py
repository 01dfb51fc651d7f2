"""URL allow/block rules, matched with a trie of reversed host labels and then path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, struct, translate

from trialtide.functions.logic import fill_missing
from trialtide.llm.runtime import add_fields, prepare_workers

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """A rule for a `path` prefix on a host and its subdomains. An empty host matches any host."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        """The rule as it is reported, such as `example.org/es/`."""
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers longer rules, then longer hosts, then block rules."""
        return len(self.text), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    """A host label or path segment. Each rule is stored at its last complete path segment."""

    subdomains: dict[str, _TrieNode] = field(default_factory=dict)
    folders: dict[str, _TrieNode] = field(default_factory=dict)
    rules_by_rest: dict[str, Rule] = field(default_factory=dict)
    longest_rest: int = -1


class RuleTrie:
    """A rule index whose lookup time depends on the URL, not on the number of rules."""

    def __init__(self, rules: Iterable[Rule], max_characters: int = 16_000_000) -> None:
        """Build the trie. It is broadcast, so rules totaling over `max_characters` are rejected."""
        self._root = _TrieNode()
        for rule in rules:
            max_characters -= len(rule.text) + 1
            if max_characters < 0:
                raise ValueError(
                    "The rules exceed max_characters, the bound on the broadcast."
                )
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"The verdict of {rule} is neither {ALLOW} nor {BLOCK}."
                )
            self._add(rule._replace(host=rule.host.translate(_ASCII_LOWER)))

    def _add(self, rule: Rule) -> None:
        node = self._root
        for label in reversed(rule.host.split(".") if rule.host else []):
            node = node.subdomains.setdefault(label, _TrieNode())
        *segments, remainder = rule.path.split("/")
        for segment in segments:
            node = node.folders.setdefault(segment, _TrieNode())
        existing_rule = node.rules_by_rest.get(remainder, rule)
        node.rules_by_rest[remainder] = max(rule, existing_rule, key=Rule.precedence)
        node.longest_rest = max(node.longest_rest, len(remainder))

    def match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        node = self._root
        matches = list(_iter_matching_rules(node, path))
        for label in reversed(host.split(".")):
            if not (node := node.subdomains.get(label)):
                break
            matches += _iter_matching_rules(node, path)
        return max(matches, key=Rule.precedence, default=None)


def _iter_matching_rules(node: _TrieNode, path: str) -> Iterator[Rule]:
    for segment in path.split("/"):
        for length in range(min(len(segment), node.longest_rest) + 1):
            if rule := node.rules_by_rest.get(segment[:length]):
                yield rule
        if not (node := node.folders.get(segment)):
            return


def split_url(url: Column | str) -> Column:
    """Parse a URL into a struct of ASCII-lowercased `host` and `path` (no query or fragment)."""
    host, path = (
        fill_missing(regexp_extract(url, _URL_PATTERN, group), "") for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return struct(host.alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame, trie: RuleTrie, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` (or null) and its `verdict`, without a shuffle.

    The host is everything between the first `://` and the next `/`, `?` or `#`. A URL that is
    null, empty or has no `://` gets an empty host and path. Unmatched URLs get the `default`
    verdict. All rows are preserved, including duplicates, and URLs may have any length.
    `Rule.precedence` decides between multiple matches. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    prepare_workers(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rules = list(
            map(broadcast_trie.value.match, hosts.to_pylist(), paths.to_pylist())
        )
        rule_texts = pa.array([rule and rule.text for rule in rules], pa.string())
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in rules], pa.string()
        )
        return pa.StructArray.from_arrays([rule_texts, verdicts], ["rule", "verdict"])

    return add_fields(
        add_fields(pages, split_url(url_column)), match_rules("host", "path")
    )
