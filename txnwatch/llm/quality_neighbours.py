"""Score text quality by the votes of the nearest labelled documents.

A text becomes counts of its words and of their written forms, hashed into a fixed
number of columns, with repeated words marked. A singular value decomposition of a
labelled sample gives the latent directions. The sample's vectors are broadcast, every
document is compared with all of them by exact cosine in blocks, and the labels of
the nearest ones are averaged by similarity.

The score is the chance of label 1. Null and empty texts, and texts like none of the
sample, get the sample's share of label 1; without labelled rows that is 0.5.
Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from txnwatch.llm.words import word_hashes

WORD_COLUMNS, FORM_COLUMNS = 2048, 1024
COLUMNS = WORD_COLUMNS + FORM_COLUMNS
#: A word's form keeps its marks and length; letters, capitals and digits become one character each.
_FORMS = bytes(65 if 65 <= c < 91 else 48 if 48 <= c < 58 else 97 if c >= 128 or 97 <= c < 123 else c for c in range(256))


def term_counts(text: str | None) -> np.ndarray:
    """Damped counts of words and forms, each part of length 1 unless it is empty."""
    data = (text or "").encode()
    words = word_hashes(data.split())
    forms = word_hashes(data.translate(_FORMS).split())
    forms[1:][words[1:] == words[:-1]] = 1
    parts = []
    for hashes, columns in ((words, WORD_COLUMNS), (forms, FORM_COLUMNS)):
        counts = np.log1p(np.bincount((hashes % np.uint64(columns)).astype(np.int64), minlength=columns))
        parts.append(counts / max(np.linalg.norm(counts), 1e-12))
    return np.concatenate(parts).astype(np.float32)


@F.pandas_udf(BinaryType())
def packed_counts(texts: pd.Series) -> pd.Series:
    """``term_counts`` as bytes."""
    return texts.map(lambda text: term_counts(text).tobytes(), na_action=None)


@dataclass
class Neighbours:
    """Labelled vectors, and the directions that take a text's counts to the same space."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int = 15

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, size: int = 48) -> Neighbours:
        """Latent directions by subspace iteration from a fixed start."""
        mean = counts.mean(axis=0) if len(counts) else np.zeros(COLUMNS, np.float32)
        centred = counts - mean
        basis = np.random.default_rng(0).standard_normal((COLUMNS, size)).astype(np.float32)
        for _ in range(8 if len(counts) else 0):
            basis = np.linalg.qr(centred.T @ (centred @ basis))[0]
        return cls(mean, basis, _unit(centred @ basis), labels.astype(np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled vectors."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if len(self.labels) == 0:
            return np.full(len(counts), prior)
        cosines = _unit((counts - self.mean) @ self.directions) @ self.vectors.T
        k = min(self.nearest, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(cosines, near, axis=1), 0, None) ** 4
        total = weights.sum(axis=1)
        votes = (weights * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where((total > 1e-9) & counts.any(axis=1), votes, prior).clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> Neighbours:
    """Learn from at most ``max_rows`` rows ``(doc_id, quality)``, picked by a hash of their id.

    The sample's counts, 12 KB a document, are the only texts' data that the driver sees.
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", packed_counts("text").alias("counts"), "quality")
        .toPandas()
        .sort_values(["doc_id", "counts", "quality"])
    )
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, COLUMNS)
    return Neighbours.fit(counts, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, neighbours: Neighbours, block: int = 256) -> DataFrame:
    """``docs`` with ``quality_score``; a column of that name is replaced. The labelled vectors are broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(neighbours)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = [np.empty(0)]
        for at in range(0, len(texts), block):
            out.append(shared.value.scores(np.stack([term_counts(text) for text in texts.iloc[at : at + block]])))
        return pd.Series(np.concatenate(out))

    return docs.withColumn("quality_score", score("text"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_scores(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``least``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_neighbours(docs, labels))
    score = F.col("quality_score")
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= least).cast("int").alias("predicted"),
    )
