"""Judge page addresses by host and path rules with a sorted sweep.

Reversing a host's labels (``www.example.net`` becomes ``net.example.www.``)
puts a host and all its subdomains into one interval of the sort order. Pages
are sorted by that key within their partition, without a shuffle, and merged
with the sorted rules. Hosts of rules whose interval is still open lie on a
stack, nested ones above.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules merged in one sweep; longer lists take several.
RULES_AT_ONCE = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, lower-cased; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    return "".join(label + "." for label in reversed(host.split(".")))


def _by_host(rules: Sequence[tuple[str, str]]) -> list[tuple[str, list[tuple[str, str, str]]]]:
    """Rules as ``(host key, [(path, rule, verdict), ...])`` in key order."""
    keyed = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        keyed.append((host_key(host.lower()), (slash + path, rule, verdict)))
    return [(key, [rule for _, rule in own])
            for key, own in groupby(sorted(keyed), key=lambda x: x[0])]


def _longer(rule: str, other: str | None) -> bool:
    return other is None or (-len(rule), rule) < (-len(other), other)


def _sweep(rules):
    def run(batches):
        hosts, at, open_hosts = rules.value, 0, []
        for batch in batches:
            found = []
            for key, path, best, verdict in zip(*(batch.column(c).to_pylist() for c in
                                                  ("key", "path", "rule", "verdict"))):
                while at < len(hosts) and hosts[at][0] <= key:
                    while open_hosts and not hosts[at][0].startswith(open_hosts[-1][0]):
                        open_hosts.pop()
                    open_hosts.append(hosts[at])
                    at += 1
                while open_hosts and not key.startswith(open_hosts[-1][0]):
                    open_hosts.pop()
                for _, own in open_hosts:
                    for prefix, rule, says in own:
                        if path.startswith(prefix) and _longer(rule, best):
                            best, verdict = rule, says
                found.append((best, verdict))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path", "key")),
                 pa.array([b for b, _ in found], pa.string()),
                 pa.array([v for _, v in found], pa.string())],
                ["id", "host", "path", "key", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The verdict on each page: ``(id, host, path, rule, verdict)``.

    ``rules`` are pairs of a verdict and a host with a path, such as
    ``("block", "example.net/en/")``. A rule fits its host and all subdomains if
    the path starts with the rule's path; the longest fitting rule wins. Without
    one, ``rule`` is null and the verdict is ``default``. Null addresses and those
    without ``://`` have an empty host and path, which fit no rule with a host.
    Repeated rows each get a row. Other columns are ignored.
    """
    url = F.col(url_column)
    judged = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"),
                          url_path(url).alias("path"), F.lit(None).cast("string").alias("rule"),
                          F.lit(default).alias("verdict"))
    labels = F.reverse(F.split("host", r"\."))
    judged = judged.withColumn("key", F.concat(F.array_join(labels, "."), F.lit(".")))
    kind = judged.schema["id"].dataType.simpleString()
    context = pages.sparkSession.sparkContext
    for at in range(0, len(rules), RULES_AT_ONCE):
        some = context.broadcast(_by_host(rules[at:at + RULES_AT_ONCE]))
        judged = judged.sortWithinPartitions("key").mapInArrow(
            _sweep(some), f"id {kind}, host string, path string, key string, rule string, verdict string")
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", "verdict")
