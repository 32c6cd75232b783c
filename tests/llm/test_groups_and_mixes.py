"""Operators that compare or weigh many rows, against brute-force versions."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.llm import embedding_duplicates, near_duplicates, set_sketch, source_mix
from txnwatch.llm.components import components
from txnwatch.llm.small_world import SmallWorld


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (60, 7), (7, 60), (200, 3)]
    ids = {i for link in links for i in link} - {5}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {row.id: row.component_id for row in found.collect()} == smallest_reachable(ids, [x for x in links if x != (5, 5)])


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 1500).astype(np.uint64)
    left, right = set_sketch.registers(elements[:1000]), set_sketch.registers(elements[100:1100])
    merged = set_sketch.registers(elements[:1100])
    assert (np.maximum(left, right) == merged).all()
    size = np.array([1000])
    assert abs(set_sketch.joint_similarity(left[None], right[None], size, size)[0] - 900 / 1100) < 0.1


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, length):
    """Copies of one text with ever more words changed, some of them linked only through others."""
    rng = np.random.default_rng(length)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", " ", "one", "ONE", "one two", "é É", "é É"]
    for changes in range(60):
        words = list(base)
        for i in rng.integers(0, 120, changes // 6):
            words[i] = f"x{rng.integers(1000)}"
        texts.append(" ".join(words).upper() if changes % 7 == 0 else " ".join(words))
    rows = list(enumerate(texts)) + [(len(texts) + 1, texts[9]), (None, texts[9])]

    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(length, max(len(words), 1))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    sets = {i: shingles(text) for i, text in rows if i is not None}
    links = [
        (i, j) for i in sets for j in sets
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * max(len(sets[i] | sets[j]), 1)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = near_duplicates.near_duplicates(docs, length).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == smallest_reachable(sets, links)
    kept = near_duplicates.drop_near_duplicates(docs, length)
    assert kept.columns == docs.columns and kept.where("doc_id is not null").count() == len(set(smallest_reachable(sets, links).values()))


@pytest.mark.parametrize("shard_size", [60, 8192])
def test_vector_links_equal_all_pairs(spark, shard_size):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    vectors = [(centre + 0.25 * rng.normal(size=16)).tolist() for _ in range(90)] + rng.normal(size=(90, 16)).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(5)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0), (404, vectors[0], None), (405, [], 0)]
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    ids = [i for i, _, _ in rows]
    root = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)])
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.embedding_duplicates(frame, shard_size=shard_size).collect()}
    assert found == {i: (int(n), root[i]) for i, n in zip(ids, near.sum(1), strict=True)} | {i: (0, i) for i, _, _ in odd}


def test_memory_is_bounded_when_all_vectors_are_near():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=32) + 0.1 * rng.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, links = SmallWorld(vectors), np.zeros((4000, 4000), bool)
    tracemalloc.start()
    embedding_duplicates.search(graph, vectors, vectors, 0.9, links)
    counts, root = embedding_duplicates.count_links(links, np.ones(4000, int), 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (counts == (vectors @ vectors.T >= 0.9).sum(axis=1) - 1).all() and counts.min() > 3000 and not root.any()
    assert peak < 16 * counts.sum() / 2


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 80))), "abcd"[i % 4] if i % 9 else "hot") for i in range(3000)]
    rows += [(None, None, None), (5000, "", "empty"), (5001, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    first, again = (source_mix.mix_sources(d, block_docs=100).toPandas() for d in (docs, docs.repartition(7)))
    columns = ["doc_id", "source", "size", "copies"]
    order = lambda f: f[columns].sort_values(columns).reset_index(drop=True)
    assert order(first).equals(order(again)) and len(first) == len(rows)
    assert first["copies"].between(0, 3).all()
    sums = first.assign(taken=first["size"] * first["copies"]).groupby("source", dropna=False)
    assert abs(sums["target"].first().sum() - first["size"].sum()) < 1e-6
    assert ((sums["taken"].sum() - sums["target"].first()).abs() <= 0.01 * sums["target"].first() + 3).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert source_mix.mix_sources(docs).count() == 0
    assert embedding_duplicates.embedding_duplicates(vectors).count() == 0
