"""Find credentials in texts through a trigram index.

Each rule is a regular expression. Its syntax tree yields a Boolean trigram query:
an OR over alternatives, each the AND of the three-letter pieces that any match must
contain. Postings ``(trigram, document)`` exist for the trigrams the rules ask for.
Intersecting them gives the documents in which a rule can match at all, and only
those run its expression. A rule without mandatory trigrams runs on every text.

Positions count code points, and a span's end lies behind its last character. Per
rule, matches are the leftmost that don't overlap; one whose value is too short is
dropped and its characters aren't searched again. Null and empty texts hold nothing.
Rows that repeat get equal results.
"""

from __future__ import annotations

import operator
import re._constants as node
import re._parser as syntax
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.tables import kept, small_enough


class SecretRule(NamedTuple):
    """A kind of secret: group ``group`` of a match must have ``least`` characters or more."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
]
#: A private key from its BEGIN line to its END line. Without an END line it goes on through
#: PEM headers and as long as what follows white space is a line of base64 or a long piece of it.
#: Repeated groups take one character at a time, which Java matches without recursion.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\x00-\uffff])*-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s{0,99}(?:Proc-Type|DEK-Info):[^\n]*){0,4}"
    r"(?:(?!\s(?!\s{0,99}(?:[A-Za-z0-9+/=\\]{24}|[A-Za-z0-9+/=\\]+[ \t\r]*(?:\n|$))))[A-Za-z0-9+/=\\\s])*)"
)
#: Tokens with a fixed prefix, and private keys.
MORE_RULES = [
    SecretRule("github", r"(?:gho|ghp|ghs|ghu)_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", PRIVATE_KEY),
]
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"


def trigram_query(regex: str) -> list[set[str]] | None:
    """Alternatives of lower-case trigrams that all occur in any match; None if a match may hold none."""
    runs = _runs({((), "")}, syntax.parse(regex))
    query = {
        frozenset(run[i : i + 3] for run in (*done, last) for i in range(len(run) - 2)) for done, last in runs
    }
    if not all(query):
        return None
    return [set(grams) for grams in sorted(query, key=sorted) if not any(other < grams for other in query)]


def _runs(found: set, nodes) -> set:
    """Follow a syntax tree; every way through it is (finished literal runs, the run that goes on)."""

    def cut(ways):
        return {((*done, last), "") for done, last in ways}

    for kind, value in nodes:
        if kind is node.LITERAL:
            found = {(done, last + chr(value).lower()) for done, last in found}
        elif kind is node.SUBPATTERN:
            found = _runs(found, value[-1])
        elif kind is node.BRANCH:
            found = set().union(*(_runs(found, option) for option in value[1]))
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT):
            low, high, inner = value
            once = _runs(found, inner)
            found = (once if high == 1 else cut(once)) | (set() if low else found)
        elif kind is not node.AT:
            found = cut(found)
    return found


def row_key() -> Column:
    """A key that equal rows share. A clash of two rows only costs a needless search."""
    return F.xxhash64("doc_id", "text")


def postings(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index of ``grams``: one row ``(gram, row_key)`` per trigram and text that holds it."""
    lowered = F.array(F.lower("text"))
    held = F.flatten(F.transform(lowered, lambda text: F.filter(F.lit(grams), lambda gram: F.contains(text, gram))))
    return docs.where("text is not null").select(row_key().alias("row_key"), F.explode(held).alias("gram"))


def candidates(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Per text that some rule can match: ``row_key`` and ``rules``, the kinds to verify."""
    asked = [
        (gram, rule.kind, branch, 1 << i, (1 << len(grams)) - 1)
        for rule in rules
        for branch, grams in enumerate(trigram_query(rule.regex) or [])
        for i, gram in enumerate(sorted(grams))
    ]
    query = F.inline(
        F.array(*[F.struct(*(F.lit(v).alias(n) for n, v in zip(_ASKED, row, strict=True))) for row in asked])
    )
    queries = docs.sparkSession.range(1).select(query)
    index = postings(docs, sorted({row[0] for row in asked}))
    return (
        index.join(F.broadcast(queries), "gram")
        .groupBy("row_key", "kind", "branch", "all_bits")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = all_bits")
        .groupBy("row_key")
        .agg(F.collect_set("kind").alias("rules"))
    )


_ASKED = ["gram", "kind", "branch", "bit", "all_bits"]


SPANS = "array<struct<start int, order int, kind string, end int>>"


def running(numbers: Column, merge: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """Each number of an array merged with all before it, such as sums or maxima.

    The numbers are at least 0, and there is one or more. An array can only grow by being
    copied, so the values are built within blocks, and each block is then merged with the
    total of those before it.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, F.lit(-1)), x)))
        )

    def blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(block))
        return F.transform(starts, lambda start: scan(F.slice(values, start, F.lit(block))))

    def joined(parts: Column, totals: Column) -> Column:
        own = F.transform(
            parts, lambda part, i: F.transform(F.slice(part, F.lit(2), F.lit(block)), lambda x: merge(totals[i], x))
        )
        return F.flatten(own)

    def merged(parts: Column) -> Column:
        totals = scan(F.transform(parts, lambda part: F.element_at(part, F.lit(-1))))
        return once(totals, lambda totals: joined(parts, totals))

    return once(once(numbers, blocks), merged)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def locate(text: Column, rule: SecretRule, order: int) -> Column:
    """A rule's spans in a text, as an array of (start, order, kind, end).

    The text is cut at the matches, so the lengths of the pieces and of the matches
    add up to the positions.
    """
    regex = F.lit(rule.regex)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.regex, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(rule.group)), F.length).alias("value"),
    )

    def spans(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda step: step.gap + F.coalesce(step["size"], F.lit(0))), operator.add)
        found = F.zip_with(
            steps,
            ends,
            lambda step, end: F.when(
                step.value >= rule.least,
                F.struct(
                    (end - step["size"]).alias("start"),
                    F.lit(order).alias("order"),
                    F.lit(rule.kind).alias("kind"),
                    end.alias("end"),
                ),
            ),
        )
        return F.array_compact(found)

    return F.when(F.regexp_like(text, regex), once(steps, spans)).otherwise(F.array().cast(SPANS))


def scan_secrets(docs: DataFrame, rules: list[SecretRule] = RULES, max_broadcast: int = 500_000) -> DataFrame:
    """``docs`` with ``secrets``: all spans by start, then in the order of the rules.

    A column of that name is replaced. The list of candidates is written and counted
    first. Up to ``max_broadcast`` of them go to every executor, and no text is
    shuffled; a longer list is joined by its key.
    """
    listed = candidates(docs, rules).select(F.col("row_key").alias("_row_key"), F.col("rules").alias("_rules"))
    listed = small_enough(kept(listed, "secret-candidates"), max_broadcast)
    text = F.coalesce("text", F.lit(""))
    found = []
    for order, rule in enumerate(rules):
        spans = locate(text, rule, order)
        if trigram_query(rule.regex) is not None:
            spans = F.when(F.array_contains("_rules", rule.kind), spans)
        found.append(F.coalesce(spans, F.array().cast(SPANS)))
    joined = docs.drop("secrets").join(listed, row_key() == F.col("_row_key"), "left")
    return joined.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_row_key", "_rules")


def mask_secrets(text: Column, spans: Column, chunk: int = 256) -> Column:
    """The text with every stretch of found spans replaced by one mark.

    ``spans`` are sorted by start. Finding a position in a text means reading up to it,
    so the text is first cut into chunks of ``chunk`` characters.
    """

    def piece(chunks: Column, start: Column, end: Column) -> Column:
        first, last = (start / chunk).cast("int"), (end / chunk).cast("int")
        head = F.substring(F.get(chunks, first), start % chunk + 1, F.lit(chunk))
        tail = F.substring(F.coalesce(F.get(chunks, last), F.lit("")), F.lit(1), end % chunk)
        inner = F.array_join(F.slice(chunks, first + 2, last - first - 1), "")
        return (
            F.when(start >= end, "")
            .when(first == last, F.substring(F.get(chunks, first), start % chunk + 1, end - start))
            .otherwise(F.concat(head, inner, tail))
        )

    def masked(state: Column) -> Column:
        starts = F.concat(F.transform(state.spans, lambda s: s.start), F.array(F.length(text)))
        ends = F.concat(F.array(F.lit(0)), running(F.transform(state.spans, lambda s: s.end), F.greatest))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(start >= end, piece(state.chunks, end, start)),
        )
        return F.array_join(gaps, MASK)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    state = F.struct(chunks.alias("chunks"), spans.alias("spans"))
    return F.when(F.size(spans) > 0, once(state, masked)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many secrets of each base kind it holds, a checksum of their places, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s.order < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans")
    )
