"""Near-duplicate vectors by small-world graphs.

Vectors with the same label are linked when their cosine reaches a bound. The vectors of
a label are dealt into shards of bounded size, and each shard gets a graph. Every vector
queries every shard of its label. An audit compares some queries with the whole
shard, and beams widen until it finds what the graph finds. Cosines are verified in double
precision and marked in one matrix per pair of shards, so a task's memory doesn't grow with
the number of links. Links are joined to components. Tasks send back a link count and one
link towards the local component per vector, never all pairs.

Vectors that are null, zero or hold null or non-finite numbers, and vectors without a
label, are linked with nothing; so are vectors of different lengths. Equal vectors are
searched once. Rows without an id are linked with nothing and have no component; rows that
share an id count as one vector when they are equal.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.components import components
from txnwatch.llm.small_world import SmallWorld
from txnwatch.llm.tables import kept

AUDITED, RECALL = 64, 0.99


def build_shard(rows: pa.Table) -> pa.Table:
    """The graph of one shard, with ids and numbers of copies, as one row."""
    rows = rows.sort_by("id")
    vectors = np.stack([np.asarray(v.values, np.float64) for v in rows["embedding"].combine_chunks()])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = (rows["id"].to_numpy(), rows["copies"].to_numpy(), vectors, SmallWorld(vectors))
    kept = rows.slice(0, 1).select(["label", "dims", "shard", "shards"])
    return kept.append_column("graph", pa.array([pickle.dumps(shard)], pa.large_binary()).cast(pa.binary()))


def search(graph: SmallWorld, target: np.ndarray, queries: np.ndarray, least: float, links: np.ndarray) -> None:
    """Mark in ``links[query, vector]`` the pairs with a cosine of ``least`` or more; the beam doubles until the audit passes."""
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    exact = (queries[audited] @ target.T >= least).sum()
    beam = 16
    while True:
        found = sum(len(query) for query, _ in graph.within(queries[audited], least, beam))
        if found >= RECALL * exact or beam >= len(target):
            break
        beam *= 2
    for query, vector in graph.within(queries, least, beam):
        sure = np.einsum("nd,nd->n", queries[query], target[vector]) >= least
        links[query[sure], vector[sure]] = True


def count_links(links: np.ndarray, copies: np.ndarray, first: int, rows: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its number of links, and the smallest position that it reaches by them.

    ``links`` marks pairs of positions; its columns start at position ``first``. With 0 it
    holds each pair twice. A few rows at a time are turned into pairs.
    """
    counts, root = np.zeros(len(copies)), np.arange(len(copies))
    for at in range(0, len(links), rows):
        low, high = np.nonzero(links[at : at + rows])
        low, high = low + at, high + first
        low, high = low[low < high], high[low < high]
        counts += np.bincount(low, copies[high], len(copies)) + np.bincount(high, copies[low], len(copies))
        left, right = root[low], root[high]
        apart = left != right
        if apart.any():
            root = _roots(len(root), left[apart], right[apart])[root]
    return counts.astype(np.int64), root


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches by links."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def embedding_duplicates(vectors: DataFrame, least: float = 0.93, shard_size: int = 8192) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row of ``vectors(vec_id, embedding, label)``."""

    def link_shards(rows: pa.Table) -> pa.Table:
        shards = [pickle.loads(graph.as_py()) for graph in rows["graph"]]
        ids, copies = (np.concatenate([shard[i] for shard in shards]) for i in (0, 1))
        x, of_x = shards[0][2:]
        y, of_y = shards[-1][2:]
        links = np.zeros((len(x), len(y)), bool)
        search(of_y, y, x, least, links)
        if len(shards) == 1:
            links |= links.T
        else:
            search(of_x, x, y, least, links.T)
        counts, root = count_links(links, copies, len(ids) - len(y))
        return pa.table({"id": ids, "links": counts, "root": ids[root]})

    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    usable = vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", "label", numbers.alias("embedding")).distinct()
    usable = kept(usable.withColumn("vector_hash", F.xxhash64("embedding")), "vectors")
    classes = kept(
        usable.groupBy("label", "vector_hash", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vector-classes",
    ).withColumn("dims", F.size("embedding"))
    shards = classes.groupBy("label", "dims").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    dealt = classes.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
    graphs = kept(
        dealt.select("label", "dims", "shard", "shards", "id", "copies", "embedding")
        .groupBy("label", "dims", "shard")
        .applyInArrow(
            build_shard, f"label {dict(classes.dtypes)['label']}, dims int, shard long, shards long, graph binary"
        ),
        "vector-graphs",
    )
    others = F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)
    pairs = F.transform(others, lambda o: F.struct(F.least("shard", o).alias("low"), F.greatest("shard", o).alias("high")))
    found = kept(
        graphs.withColumn("pair", F.explode(pairs))
        .groupBy("label", "dims", "pair")
        .applyInArrow(link_shards, "id long, links long, root long"),
        "vector-links",
    )
    reached = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).join(reached, "id", "left")
    of_class = classes.join(counted, "id").select(
        "label",
        "vector_hash",
        "embedding",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    linked = usable.join(of_class, ["label", "vector_hash", "embedding"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors; the smallest id of each component is kept."""
    found = embedding_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
