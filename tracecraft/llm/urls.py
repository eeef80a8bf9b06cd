"""URL filtering by allow and block rules, held in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules travel to every task, so their number is bounded.
MAX_RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    """Where a sequence of labels or segments leads; ``ends`` are rules whose last segment may go on."""

    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    ends: list[tuple[str, str, str]] = field(default_factory=list)


class UrlTrie:
    """Finds the longest rule for a host and path: most host labels first, then the longest path."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends.append((last, rule.host + rule.path, rule.verdict))
            node.ends.sort(key=lambda end: -len(end[0]))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """``(rule, verdict)`` of the longest rule that fits, else nulls."""
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            hosts.append(node)
        for node in reversed(hosts):
            if best := self._longest(node, path.split("/")):
                return best[1], best[2]
        return None, None

    @staticmethod
    def _longest(node: _Node, segments: list[str]) -> tuple[str, str, str] | None:
        best = None
        for segment in segments:
            best = next((end for end in node.ends if segment.startswith(end[0])), best)
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with its other columns as struct ``row``, and ``host, path, rule, verdict`` of each url.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; the path is what follows up to ``?``, ``#`` or the end. A
    null url or one without ``://`` has both empty. Where no rule fits, ``rule`` is
    null and ``verdict`` is ``default``. Of two equal rules the first counts.
    Every row is judged by itself, so repeated rows and skewed hosts need no care.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every task; the bound is {MAX_RULES}")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    url = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url_col), url, i), F.lit(""))
    return (
        pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                     F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
        .withColumn("found", judge("host", "path"))
        .select("row", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
    )


def allowed_pages(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """The pages whose url is allowed, with the columns of ``pages``."""
    return judge_urls(pages, rules, url_col, default).where("verdict = 'allow'").select("row.*")
