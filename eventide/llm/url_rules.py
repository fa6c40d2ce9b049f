"""Allow and block rules for URLs, matched by the most specific rule.

Rules sit in a trie over host labels from the right (``com``, ``example``,
``www``) and then over whole path segments, so a URL meets every rule that fits
it on one walk, however many rules there are. The trie is broadcast; it holds
nothing but the rules, which the caller gives as a list.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class RuleTrie:
    """Finds the longest rule (by host labels, then by path) that fits a URL.

    A rule ``host/path`` fits its host and all subdomains where the URL's path
    starts with the rule's. If a rule is given twice, blocking wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self._root: dict = {}
        for rule, verdict in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self._root
            for label in reversed(host.lower().split(".") if host else []):
                node = node.setdefault(label, {})
            # Path nodes hang below the key "/"; the text after the last slash of
            # a rule may end within a segment and is kept beside its node.
            node = node.setdefault("/", {})
            *whole, rest = (slash + path).split("/")
            for segment in whole[1:] if slash else []:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})
            key = (bool(slash), rest)
            if ends.get(key, ("", ALLOW))[1] != BLOCK:
                ends[key] = (rule, verdict)

    @staticmethod
    def _along(node: dict, path: str) -> tuple[str, str] | None:
        """The longest rule below a host's path node that ``path`` starts with."""
        best = node.get(None, {}).get((False, ""))  # a rule for the bare host, without a slash
        segments = path.split("/")[1:]
        for i, segment in enumerate(segments):
            rest = "/".join(segments[i:])
            fitting = [(len(end), found) for (slash, end), found in node.get(None, {}).items()
                       if slash and rest.startswith(end)]
            if fitting:
                best = max(fitting)[1]
            node = node.get(segment) if i + 1 < len(segments) else None
            if node is None:
                break
        return best

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """``(rule, verdict)`` or None."""
        node, best = self._root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self._along(node["/"], path) or best
        return best


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; '' without one or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, *, url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """Add ``host, path, rule, verdict`` to each row.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, which
    includes null URLs and texts that are not URLs. Columns of these names are
    replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        found = [match(h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    return (parts.withColumn("__found", judge("host", "path"))
            .withColumns({"rule": F.col("__found.rule"), "verdict": F.col("__found.verdict")})
            .drop("__found"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the default rules on every page."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
