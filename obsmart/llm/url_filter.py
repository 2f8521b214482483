"""Allow and block lists for URLs, matched by the longest rule.

Rules name a host and the beginning of a path. They sit in a trie over the
host's labels from the right (``com``, ``example``, ``www``) and then over the
path's segments, so a look-up costs as many steps as the URL has parts,
however many rules there are. The trie is broadcast: it is a list that the
caller already holds, not data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    found = _PARTS.match(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


class RuleTrie:
    """The longest rule for a host and path: the most specific host first, then the longest path."""

    def __init__(self, rules: Iterable[Rule]):
        self._root: dict = {}
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            # A dot never occurs in a label, so it can lead from the host's trie to the paths'.
            node = node.setdefault(".", {})
            *whole, rest = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(segment + "/", {})
            # What follows the last slash may be the beginning of a longer segment.
            node.setdefault(None, {}).setdefault(rest, rule)

    def find(self, host: str, path: str) -> Rule | None:
        found, node = None, self._root
        for label in reversed(host.split(".")):
            if (node := node.get(label)) is None:
                break
            if "." in node:
                found = self._longest(node["."], path) or found
        return found

    @staticmethod
    def _longest(node: dict, path: str) -> Rule | None:
        found, at = None, 0
        while node is not None:
            end = path.find("/", at) + 1 or len(path)
            if beginnings := node.get(None):
                rest = path[at:]
                fits = [b for b in beginnings if rest.startswith(b)] if len(beginnings) < 9 else [
                    rest[:n] for n in range(min(len(rest), max(map(len, beginnings))) + 1) if rest[:n] in beginnings
                ]
                if fits:
                    found = beginnings[max(fits, key=len)]
            node, at = (node.get(path[at:end]), end) if end > at else (None, at)
        return found


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every page.

    A rule fits its host and all subdomains, if the path begins with the
    rule's. Where none fits, ``rule`` is null and the verdict is
    ``otherwise``; so it is for null urls and for those without a ``://``,
    whose host and path are empty. Of equal rules, the first one counts.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = trie.value.find
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            found = [find(*p) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    pa.array([h for h, _ in parts], pa.string()),
                    pa.array([p for _, p in parts], pa.string()),
                    pa.array([r and r.name for r in found], pa.string()),
                    pa.array([r.verdict if r else otherwise for r in found], pa.string()),
                ],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    urls = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
