"""Allow or block web addresses by host rules and pattern rules.

Every rule becomes one regular expression over ``host + path`` and is indexed by
its rarest literal token. The tokens of an address fetch the rules filed under
them, and only those run their expressions; rules without a whole literal token
run on every address.

A host rule such as ``example.org/docs/`` fits that host, its subdomains and all
paths that start with ``/docs/``; the longest fitting host rule decides. Where none
fits, the longest fitting pattern rule does, and where none of those fits either the
address is allowed. In a pattern, ``*`` stands for any run of characters and ``^`` for
a separator (anything but a letter or digit) or an end of the address.

The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
lower case; the path follows up to ``?`` or ``#``. A null address, or one without
``://``, has neither and is allowed. Rows that repeat are judged alike.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str
    text: str
    is_host: bool = True


HOST_RULES = [
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
]
#: Gambling, pharmacy and advertising addresses.
PATTERN_RULES = [
    Rule("block", text, is_host=False)
    for text in (
        "^casino^", "^free-bets^", "^poker^", "^cheap-pills^", "^viagra^", "^adult^",
        "^ads^", "^adserver^", "^banner^*^click^", "*-casino-*",
    )
]
_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_regex(rule: Rule) -> str:
    """The expression that finds a rule's addresses in ``host + path``."""
    if rule.is_host:
        return r"(?s)^(?:[^/]*\.)?" + re.escape(rule.text)
    parts = {"*": ".*", "^": r"(?:^|$|[^\p{L}\p{N}])"}
    return "(?s)" + "".join(parts.get(c, re.escape(c)) for c in rule.text)


def rule_tokens(rule: Rule) -> list[str]:
    """Tokens that every address of the rule holds whole: those with a separator or an end on both sides."""
    text = f"^{rule.text}" if rule.is_host else rule.text
    found = re.findall(r"(?<=[^a-zA-Z0-9*])[a-zA-Z0-9]+(?=[^a-zA-Z0-9*])", text)
    return [token.lower() for token in found]


def url_tokens(address: Column) -> Column:
    """The distinct runs of letters and digits, A-Z in lower case."""
    tokens = F.split(F.translate(address, _UPPER, _LOWER), r"[^a-z0-9]+")
    return F.array_distinct(F.filter(tokens, lambda token: token != ""))


def token_counts(addresses: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """In how many addresses each token of the rules occurs; at most one row per such token is collected."""
    wanted = sorted({token for rule in rules for token in rule_tokens(rule)})
    tokens = addresses.select(F.explode(F.array_intersect(url_tokens(F.col("address")), F.lit(wanted))).alias("token"))
    return {row.token: row["count"] for row in tokens.groupBy("token").count().collect()}


def filter_urls(pages: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``pages`` with the struct ``url_filter``: host, path, host rule, pattern and verdict.

    A column of that name is replaced. ``rules`` is a list kept by people, so the
    index is small; it travels with the plan as a hash table of literal buckets.
    """
    rules = HOST_RULES + PATTERN_RULES if rules is None else rules
    url = F.col("url")
    host = F.translate(F.coalesce(F.regexp_extract(url, _HOST, 1), F.lit("")), _UPPER, _LOWER)
    path = F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))
    found = pages.withColumn("url_filter", F.struct(host.alias("host"), path.alias("path")))
    address = F.concat("url_filter.host", "url_filter.path")
    counts = token_counts(found.select(address.alias("address")), rules)

    n_buckets = 2 * len(rules) + 1
    filed = {rule: min(rule_tokens(rule), key=lambda t: (counts.get(t, 0), t), default=None) for rule in rules}
    buckets = [[] for _ in range(n_buckets)]
    for rule, token in filed.items():
        if token is not None:
            buckets[crc32(token.encode()) % n_buckets].append((rule, token))

    def entry(rule: Rule, token: str | None) -> Column:
        return F.struct(
            F.lit(token).cast("string").alias("token"), F.lit(rule.is_host).alias("is_host"),
            F.lit(len(rule.text)).alias("length"), F.lit(rule.text).alias("text"),
            F.lit(rule.verdict).alias("verdict"), F.lit(rule_regex(rule)).alias("regex"),
        )

    kind = "array<struct<token string, is_host boolean, length int, text string, verdict string, regex string>>"
    nothing = F.array().cast(kind)
    index = F.array(*[F.array(*[entry(*filing) for filing in bucket]) if bucket else nothing for bucket in buckets])
    unfiled = [entry(rule, None) for rule, token in filed.items() if token is None]
    always = F.array(*unfiled) if unfiled else nothing
    fetched = F.flatten(
        F.transform(
            url_tokens(address),
            lambda token: F.filter(
                F.get(index, (F.crc32(token) % n_buckets).cast("int")), lambda e: e.token == token
            ),
        )
    )
    fitting = F.filter(F.concat(fetched, always), lambda e: F.regexp_like(address, e.regex))
    best = F.get(F.sort_array(F.transform(fitting, _rank), asc=False), F.lit(0))
    matched = found.withColumn("url_filter", F.col("url_filter").withField("best", best))
    best = F.col("url_filter.best")
    return matched.withColumn(
        "url_filter",
        F.struct(
            "url_filter.host", "url_filter.path",
            F.when(best.is_host, best.text).alias("rule"),
            F.when(~best.is_host, best.text).alias("pattern"),
            F.coalesce(best.verdict, F.lit("allow")).alias("verdict"),
        ),
    )


def _rank(entry: Column) -> Column:
    """The fields that order fitting rules: host rules first, then the longest."""
    return F.struct(entry.is_host, entry.length, entry.text, entry.verdict)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select(
        "page_id", "url_filter.host", "url_filter.path", "url_filter.rule", "url_filter.verdict", "url_filter.pattern"
    )
