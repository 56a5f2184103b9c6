"""Allow and block rules for URLs, looked up in one trie.

The trie's first levels are host labels from the right (``com``, ``example``,
``www``), the next ones path segments.  A URL walks down it once, so its cost
depends on the URL's depth and not on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.tables import read_table

#: (verdict, host, path) of the rules applied to crawled pages.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
MAX_RULES = 2_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A rule's path is a prefix: its closed segments are levels of the trie, and
    what follows its last ``/`` (mostly nothing) must begin the URL's next segment.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules exceed the {MAX_RULES} that are broadcast to every worker")
        self.hosts: dict = {}
        for verdict, host, path in rules:
            node = self.hosts
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, rest = path.split("/")
            node = node.setdefault(None, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            # of two equal rules the blocking one holds
            ends = node.setdefault(None, {})
            if ends.get(rest, ("",))[0] != "block":
                ends[rest] = (verdict, host + path)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest fitting rule: the longest host first, then the longest path."""
        paths, node = [], self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                paths.append(node[None])
        segments = path.split("/")
        for node in reversed(paths):
            found = None
            for segment in [*segments, None]:
                for rest, rule in sorted(node.get(None, {}).items(), key=lambda x: len(x[0])):
                    if segment is not None and segment.startswith(rest):
                        found = rule
                node = node.get(segment) if segment is not None else None
                if node is None:
                    break
            if found:
                return found
        return None


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row.

    A URL that no rule fits, a null URL and one without ``://`` get a null rule
    and the ``default`` verdict.  Repeated rows are judged one by one; other
    columns are left out.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("struct<rule: string, verdict: string>")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match = trie.value.match
        for hosts, paths in parts:
            found = [match(h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r for _, r in found], "verdict": [v for v, _ in found]})

    split = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    return split.withColumn("judged", judge("host", "path")).select(id_col, "host", "path", "judged.rule", "judged.verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the page rules on every crawled page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
