"""Mixing sources to target weights by cube-method balanced sampling.

Every source gets a share of all words by its weight, but never more than a set
multiple of the words it has; what that leaves over goes to the other sources by
weight. A document is then taken a whole number of times. The whole part of
``target / words of the source`` holds for all of the source's documents, and the
rest is a chance of one more copy, drawn by the cube method: chances move along
directions that change neither the expected number of documents nor of words,
until each is 0 or 1, apart from a few that are settled one by one.

The draw runs in blocks of a source's documents, so a source of any size spreads
over many tasks. What the blocks leave undecided is drawn together in a further
pass, until one block per source remains. Blocks and random numbers depend on
``doc_id``, text size and seed only, so reruns agree.

Null or empty texts have size 0 and take no words. A null source is a source of
its own. Rows that repeat are drawn one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.words import WORD
from txnwatch.llm.tables import kept, small_enough

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sized: DataFrame, weights=WEIGHTS, most: float = 3.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``source_docs`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn. A source's
    target is ``min(most * size, level * weight)`` with the one level at which the
    targets add up to all words. Sorted by the level at which they reach their
    bound, the bounded sources come first, so running sums find that level.
    """
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs")
    )
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_turn) - 1) % len(weights)
    bound = (most * F.col("source_size")).cast("double")
    weighted = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("bound", bound)
        .withColumn("full_at", F.col("bound") / F.col("weight"))
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    levels = weighted.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole)
    target = F.least("bound", F.coalesce(reached, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", "source_docs", target.alias("target"))


def cube_flight(chance: np.ndarray, totals: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while the sums of ``chance * totals`` stay.

    ``totals`` has a column per balanced total. As many chances as there are
    columns can stay undecided.
    """
    chance = chance.copy()
    free = np.flatnonzero((chance > 0) & (chance < 1))
    held, following = list(free[: totals.shape[1] + 1]), totals.shape[1] + 1
    while len(held) > totals.shape[1]:
        rows = totals[held].T
        way = np.linalg.svd(rows)[2][-1]
        p = chance[held]
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(way > 1e-12, (1 - p) / way, np.where(way < -1e-12, -p / way, np.inf)).min()
            back = np.where(way > 1e-12, p / way, np.where(way < -1e-12, (p - 1) / way, np.inf)).min()
        step = room if rng.random() * (room + back) < back else -back
        p = np.clip(p + step * way, 0, 1)
        p[p < 1e-9], p[p > 1 - 1e-9] = 0, 1
        chance[held] = p
        held = [i for i in held if 0 < chance[i] < 1]
        while len(held) <= totals.shape[1] and following < len(free):
            held.append(free[following])
            following += 1
    return chance


def _land(chance: np.ndarray, size: np.ndarray, words_owed: float) -> np.ndarray:
    """Of all ways to settle a few documents, the one whose words and documents come nearest."""
    ways = (np.arange(1 << len(chance))[:, None] >> np.arange(len(chance))) & 1
    words_off = np.abs((ways - chance) @ size - words_owed)
    docs_off = np.abs(ways.sum(axis=1) - chance.sum())
    return ways[np.argmin(words_off + 0.02 * size.mean() * docs_off)]


def _draw_of(seed: int, last: bool, landing: int = 14):
    """A function that draws one block; on the last pass it settles all of it.

    The last pass keeps ``landing`` documents out of the flight and settles them
    together with what the flight leaves undecided.
    """

    def draw(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["doc_hash"].to_numpy(), kind="stable"))
        rng = np.random.default_rng([seed, len(rows), int(rows["doc_hash"][0].as_py()) & 0xFFFFFFFF])
        size = rows["size"].to_numpy().astype(float)
        totals = np.column_stack([np.ones(len(rows)), size / max(size.max(), 1)])
        start = rows["chance"].to_numpy()
        undecided = np.flatnonzero((start > 0) & (start < 1))
        flying = np.ones(len(rows), bool)
        flying[undecided[len(undecided) - landing * last :] if len(undecided) > landing else undecided[:0]] = False
        chance = start.copy()
        chance[flying] = cube_flight(start[flying], totals[flying], rng)
        if last:
            undecided = np.flatnonzero((chance > 0) & (chance < 1))
            if len(undecided):
                chance[undecided] = _land(chance[undecided], size[undecided], (start - chance) @ size)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chance))

    return draw


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, most: float = 3.0, block_docs: int = 2000, seed: int = 0
) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = kept(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    sources = kept(source_targets(sized, weights, most), "mix-sources").withColumnRenamed("source", "of_source")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    undecided = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("copies", F.floor(share + 1e-9))
        .withColumn("chance", F.greatest(share - F.col("copies"), F.lit(0.0)))
        .withColumn("doc_hash", F.xxhash64("doc_id", "size", F.lit(seed)))
    )
    most_docs = sources.agg(F.max("source_docs")).first()[0] or 0
    decided, schema = [], undecided.schema
    while True:
        blocks, last = -(-most_docs // block_docs), most_docs <= block_docs
        block = F.pmod("doc_hash", F.ceil(F.col("source_docs") / block_docs)) if not last else F.lit(0)
        blocked = undecided.groupBy("source", block.alias("block"))
        drawn = kept(blocked.applyInArrow(_draw_of(seed, last), schema), "mix-draw")
        open_ = F.col("chance").between(1e-12, 1 - 1e-12)
        decided.append(drawn.where(~open_))
        if last:
            break
        undecided = drawn.where(open_).withColumn("source_docs", F.ceil(F.col("source_docs") / block_docs) * 2)
        most_docs = 2 * blocks
    taken = decided[0]
    for more in decided[1:]:
        taken = taken.unionByName(more)
    copies = (F.col("copies") + F.round("chance")).cast("long")
    return taken.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, which can be never.

    Rows that share a ``doc_id`` are all taken as often as the most taken of them.
    """
    mixed = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    mixed = small_enough(kept(mixed.where("_copies > 0"), "mix-copies"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    joined = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("_id")))
    return joined.withColumn("_copies", times).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: how many words each one gives to its source's target."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
