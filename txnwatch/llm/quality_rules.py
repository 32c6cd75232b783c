"""Quality rules: fixed bounds on a text's statistics, then boosted trees over them.

A text fails outright when it has fewer than 50 words or when more than half of
its words lie in three-word windows that occur again in the text. The others are
judged by gradient-boosted trees fitted to labelled documents. The chance of a
good text may only fall as the shares of symbols, repeated lines and repeated
words grow.

Texts that are null or empty have no words and fail. Repeated rows get the same
verdict. With no labelled rows, or labels of one kind only, the fixed bounds
alone decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from txnwatch.llm import boosting
from txnwatch.llm.words import shingle_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks",
]
#: Per feature of the trees, the direction in which the score may move.
MONOTONE = {
    "words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "upper": 0, "digits": 0, "marks": 0,
}
_SPACES = " \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?.,;:"


def count_text(text: str | None) -> tuple[int, ...]:
    """The values named in ``COUNTS`` for one whole text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    hashes = word_hashes(words)
    return (
        len(words),
        len(text) - sum(text.count(c) for c in _SPACES),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated(hashes),
        len(lines),
        len(set(words)),
        *(len(data) - len(data.translate(None, chars)) for chars in (_UPPER, _DIGITS, _MARKS)),
    )


def _repeated(hashes: np.ndarray) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = shingle_hashes(hashes, 3)
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found = np.flatnonzero(np.isin(windows, twice))
    inside = np.zeros(len(hashes), bool)
    for i in range(3):
        inside[found + i] = True
    return int(inside.sum())


COUNT_FIELDS = [StructField(name, LongType()) for name in COUNTS]


@F.pandas_udf(StructType(COUNT_FIELDS))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """``COUNTS`` of each text, as a struct."""
    return pd.DataFrame(map(count_text, texts), columns=COUNTS)


def features(counts: pd.DataFrame) -> np.ndarray:
    """The columns named in ``MONOTONE``: sizes on a log scale, everything else as a share."""
    words, chars, lines = (np.maximum(counts[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    shares = [
        counts["n_symbols"] / chars, counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
        counts["n_distinct_words"] / words, counts["n_upper"] / chars, counts["n_digits"] / chars,
        counts["n_marks"] / chars,
    ]
    return np.column_stack([np.log(words), chars / words, *shares])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Text and quality of at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``labels`` needs ``doc_id`` and ``quality``; rows without either are left out.
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> boosting.FlatTrees | None:
    """Trees fitted to at most ``max_rows`` labelled documents; None when they show one label or none."""
    sample = (
        labelled_sample(docs, labels, max_rows)
        .select(text_counts("text").alias("counts"), "quality")
        .select("counts.*", "quality")
        .toPandas()
        .sort_values([*COUNTS, "quality"])
    )
    if sample["quality"].nunique() < 2:
        return None
    return boosting.fit(features(sample), sample["quality"], list(MONOTONE.values()))


def judge_quality(docs: DataFrame, trees: boosting.FlatTrees | None, least: float = 0.5) -> DataFrame:
    """``docs`` with the struct ``quality_rules``: its counts, ``score``, ``base_failed`` and ``kept``.

    A column of that name is replaced. ``score`` is the trees' chance of a good
    text, null without trees; texts below ``least`` are not kept.
    """

    @F.pandas_udf(StructType([*COUNT_FIELDS, StructField("score", DoubleType())]))
    def counts_and_score(texts: pd.Series) -> pd.DataFrame:
        counts = pd.DataFrame(map(count_text, texts), columns=COUNTS)
        return counts.assign(score=trees.score(features(counts)) if trees else np.nan)

    found = F.col("quality_rules")
    failed = (found.n_words < 50) | (100 * found.n_repeat_words > 50 * found.n_words)
    kept = ~failed & (F.coalesce(found.score, F.lit(1.0)) >= least)
    judged = docs.withColumn("quality_rules", counts_and_score("text"))
    return judged.withColumn("quality_rules", found.withField("base_failed", failed).withField("kept", kept))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by trees fitted to the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = judge_quality(docs.select("doc_id", "text"), fit_rules(docs, labels)).select("doc_id", "quality_rules.*")
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
