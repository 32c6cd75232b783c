"""Groups of near-duplicate documents by set sketches of their word shingles.

Two documents are linked when their sets of shingles have a Jaccard similarity of at
least ``percent``. A document with fewer words than a shingle has all of them as its
only one; without words it has none and is linked with nothing.

1. Every text becomes a sketch, a set size and a checksum of the set. Documents with
   equal sets form one class, and only its smallest id goes on.
2. Bands of registers put similar classes into the same buckets. In every bucket each
   member is paired with the smallest id, which joins a group of any size by as many
   pairs as it has members.
3. Pairs must have a likely similarity near the bound by their sketches, then their full
   sets are compared.
4. Members of a bucket that are in different components after that are compared with
   each other as well, in blocks, so no link is lost.

Rows that share a ``doc_id`` count as one document. Rows without one are linked with
nothing and have no component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType
from xxhash import xxh3_128_digest

from txnwatch.llm.components import components
from txnwatch.llm.set_sketch import BAND_SIZE, BANDS, REGISTERS, joint_similarity, registers
from txnwatch.llm.words import shingle_hashes, word_hashes
from txnwatch.llm.tables import kept, small_enough

#: How far below the bound a sketch's estimate may lie: over five standard deviations.
MARGIN = 0.13
#: Members of a bucket compared with each other in one task, and the columns they are hashed into for it.
CHUNK, COLUMNS = 256, 16_384


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The distinct shingles of a text, A-Z in lower case, as sorted hashes."""
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(shingle_hashes(words, min(length, max(len(words), 1))))


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    kind = StructType(
        [StructField("n_shingles", LongType()), StructField("set_hash", BinaryType()), StructField("registers", BinaryType())]
    )

    @F.pandas_udf(kind)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingle_set(text, length)
            rows.append((len(own), xxh3_128_digest(own.tobytes()), registers(own).tobytes()) if len(own) else (0, None, None))
        return pd.DataFrame(rows, columns=kind.names)

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


@F.pandas_udf(DoubleType())
def likely_similarity(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
    """``joint_similarity`` of packed registers."""
    a, b = (np.frombuffer(b"".join(side), "<u2").reshape(-1, REGISTERS) for side in (left, right))
    return pd.Series(joint_similarity(a, b, n_left.to_numpy(), n_right.to_numpy()))


def _full_sets(ids: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, own)``: the sorted shingle hashes of the texts whose ids are listed."""

    @F.pandas_udf(ArrayType(LongType()))
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, length).view(np.int64) for text in texts])

    ids = kept(ids.distinct(), "near-ids")
    texts = docs.select("doc_id", "text").join(small_enough(ids), "doc_id").dropDuplicates(["doc_id"])
    return kept(texts.select("doc_id", full_set("text").alias("own")), "near-sets")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the bound; sketches rule most others out first."""
    side = [classes.select(F.col("id").alias(x), F.col("size").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab"]
    sized = pairs.join(side[0], "a").join(side[1], "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    )
    likely = likely_similarity("r_a", "r_b", "n_a", "n_b") >= percent / 100 - MARGIN
    near = kept(sized.where(likely).select("a", "b"), "near-pairs")
    sets = _full_sets(near.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, length)
    side = [sets.select(F.col("doc_id").alias(x), F.col("own").alias(f"s_{x}")) for x in "ab"]
    common = F.size(F.array_intersect("s_a", "s_b"))
    return near.join(side[0], "a").join(side[1], "b").where(
        100 * common >= percent * (F.size("s_a") + F.size("s_b") - common)
    ).select("a", "b")


def _links_apart(members: DataFrame, reached: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different components so far.

    Members are compared per centre of their buckets, in blocks of two chunks, so a
    large group spreads over many tasks and only links leave them.
    """
    apart = members.where("members > 2").join(reached, "id", "left")
    apart = apart.withColumn("component_id", F.coalesce("component_id", "id"))
    several = apart.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    apart = apart.join(several.where("low < high").select("bucket"), "bucket").where("id <> centre")
    apart = kept(apart.select("centre", "id", "component_id").distinct(), "open-members")

    chunks = apart.groupBy("centre").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).where("chunks > 0")
    sets = _full_sets(apart.select(F.col("id").alias("doc_id")), docs, length).withColumnRenamed("doc_id", "id")
    own, other = F.pmod(F.xxhash64("id"), F.col("chunks")), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    blocks = F.transform(other, lambda o: F.struct(F.least(own, o).alias("low"), F.greatest(own, o).alias("high")))
    placed = apart.join(chunks, "centre").select("centre", "id", "component_id", F.explode(blocks).alias("block"))

    def compare(rows: pa.Table) -> pa.Table:
        ids, components_ = rows["id"].to_numpy(), rows["component_id"].to_numpy()
        own = [np.asarray(values.values) for values in rows["own"].combine_chunks()]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        # Hashed into columns, sets can only seem to have more in common.
        flat = np.repeat(np.arange(len(own)), sizes) * COLUMNS + np.concatenate(own) % COLUMNS
        counts = np.bincount(flat, minlength=len(own) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)
        common = counts @ counts.T
        able = (100 + percent) * common >= percent * (sizes[:, None] + sizes)
        links = [
            (ids[i], ids[j])
            for i, j in zip(*np.nonzero(np.triu(able & (components_[:, None] != components_), 1)), strict=True)
            if (100 + percent) * len(np.intersect1d(own[i], own[j], assume_unique=True)) >= percent * (sizes[i] + sizes[j])
        ]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return placed.join(sets, "id").groupBy("centre", "block").applyInArrow(compare, "a long, b long")


def band_keys() -> list[Column]:
    """A key per band of registers; the band's number is part of it."""
    width = 2 * BAND_SIZE
    return [F.xxhash64(F.lit(i), F.substring("registers", width * i + 1, width)) for i in range(BANDS)]


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    A component is named by its smallest id; that document is the one to keep.
    """
    sketches = kept(_sketches(docs, length), "sketches")
    classes = kept(
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("registers").alias("registers")),
        "set-classes",
    )
    banded = classes.select("id", "size", F.explode(F.array(*band_keys())).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("members")).where("members > 1")
    members = kept(banded.join(buckets, "bucket"), "bucket-members")

    stars = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = kept(_verified(stars, classes, docs, length, percent), "star-links")
    reached = components(links)
    more = kept(_links_apart(members, reached, docs, length, percent), "more-links")
    if not more.isEmpty():
        reached = components(links.union(more))

    named = classes.select("set_hash", "id").join(reached, "id", "left")
    named = named.select("set_hash", F.coalesce("component_id", "id").alias("component_id"))
    own = F.coalesce("component_id", "doc_id").alias("component_id")
    return sketches.join(named, "set_hash", "left").select("doc_id", "n_shingles", own)


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    found = near_duplicates(docs, length, percent)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(small_enough(kept(dropped, "dropped-ids")), "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles; the smallest id of each group is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return near_duplicates(docs, length=2).select("*", kept)
