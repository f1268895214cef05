"""Allow and block lists for URLs, as a trie over reversed host labels and then path segments.

A rule names a host and a path prefix. It fits its host and every subdomain
when the URL's path starts with the rule's path. The rule with the longest
host wins, then the one with the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propertylake.llm.text import with_added

ALLOW, BLOCK = "allow", "block"
# The trie goes to every executor whole: a million rules take a few hundred MB.
MAX_RULES = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class PathNode:
    """Below whole segments: deeper nodes, and rules by how the next segment must begin."""

    below: dict[str, PathNode] = field(default_factory=dict)
    begins: dict[str, UrlRule] = field(default_factory=dict)
    longest: int = 0


@dataclass
class HostNode:
    below: dict[str, HostNode] = field(default_factory=dict)
    paths: PathNode | None = None


def build_trie(rules: Iterable[UrlRule]) -> HostNode:
    """Two rules for one host and path: the blocking one stays."""
    root = HostNode()
    for count, rule in enumerate(rules):
        if count >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.below.setdefault(label, HostNode())
        node.paths = at = node.paths or PathNode()
        *whole, begin = rule.path.split("/")
        for segment in whole:
            at = at.below.setdefault(segment, PathNode())
        if begin not in at.begins or at.begins[begin].verdict != BLOCK:
            at.begins[begin] = rule
            at.longest = max(at.longest, len(begin))
    return root


def _in_path(node: PathNode, segments: list[str]) -> UrlRule | None:
    found = None
    for segment in segments:
        ends = range(min(len(segment), node.longest), -1, -1)
        found = next((node.begins[segment[:end]] for end in ends if segment[:end] in node.begins), found)
        node = node.below.get(segment)
        if node is None:
            return found
    return found


def match(root: HostNode, host: str, path: str) -> UrlRule | None:
    """The longest rule that fits, or None."""
    found, node, segments = None, root, path.split("/")
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        if node.paths is not None:
            found = _in_path(node.paths, segments) or found
    return found


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with columns host, path, rule and verdict; they replace columns of those names.

    A URL that no rule fits has a null rule and the verdict ``default``. A
    URL without a host (null, empty or no ``://``) cannot be vouched for and
    is blocked. Every row is judged by itself, so repeated rows agree.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            rows = []
            for host, path in zip(hosts, paths, strict=True):
                rule = match(trie.value, host, path)
                rows.append((rule.name, rule.verdict) if rule else (None, default if host else BLOCK))
            yield pd.DataFrame(rows, columns=["rule", "verdict"])

    parts = pages.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.withColumn("judged", judge("host", "path"))
    found = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}
    return with_added(judged, "row", found)
