"""Phrases against a plain count of all word runs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from txnwatch.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, same, most):
    """(lang, rank, phrase, a, l, r, n, score) from whole counts of all runs of up to five words."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if a >= least and len(key) > 2}
    covered = set()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                if 100 * a >= same * found[part]:
                    covered.add(part)
    ranked = {}
    for (lang, *words), a in found.items():
        if (lang, *words) in covered:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, items in ranked.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(items)[:most])
    }


@pytest.fixture(scope="module")
def texts():
    # Made-up texts from few words, so that phrases repeat.
    draw = random.Random(4)
    words = ["To", "be", "or", "not", "été", "日本", "a_b", "x\x00y", "É", "\x85"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", " ; ", "\x0b", "!?"]
    rows = [(None, None), ("en", ""), ("en", None), ("", "to be"), ("en", " . , "), ("en", "to be " * 400)]
    for i in range(300):
        text = "".join(draw.choice(words[: 4 + i % 7]) + draw.choice(marks) for _ in range(draw.randrange(60)))
        rows.append((draw.choice(["en", "en", "fr", None, "und"]), text))
    return rows + rows[:50]


@pytest.mark.parametrize(("least", "same", "most"), [(5, 100, 2000), (10, 60, 7), (100, 100, 50)])
def test_equals_plain_counts(spark, texts, least, same, most):
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "lang string, text string, n int, phrase string").repartition(5)
    found = phrases.collocations(docs, least, same, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(row) for row in found.collect()} == plain_collocations(texts, least, same, most)


def test_documents_of_the_odd_tables(spark, odd):
    rows = [(row.lang, row.text) for row in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert {tuple(row) for row in phrases.document_phrases(spark, odd).collect()} == plain_collocations(rows, 100, 100, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filter_keeps_every_phrase():
    hashes = np.random.default_rng(3).integers(0, 2**63, 100_000).astype(np.uint64) * np.uint64(2)
    words = np.zeros(phrases.PhraseFilter.SLOTS, np.uint64)
    for slots, bits in phrases.PhraseFilter.places(hashes):
        np.bitwise_or.at(words, slots, bits)
    known = phrases.PhraseFilter(np.arange(len(words)), words.view(np.int64))
    assert known.may_have(hashes).all()
    assert known.may_have(hashes + np.uint64(1)).mean() < 0.01


def test_words_are_cut_as_by_splitting():
    draw = random.Random(7)
    for size in [0, 1, 2, 3] * 20 + [500]:
        text = "".join(draw.choice("aB é日\t .,\n\x0b\x00") for _ in range(size)).encode()
        words, starts = phrases._cut(text)
        assert words.to_pylist() == text.translate(phrases.PLAIN).replace(b"\xff", b" \xff ").split()
        assert all(text[at] not in b" \t" for at in starts)
