"""Token alignments against a plain version that compares the byte ranges of all tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnwatch.llm import token_alignment as alignment
from txnwatch.llm.word_codes import cut_all, cut_words, encode_joined


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in alignment.TOKENIZERS)


@pytest.fixture(scope="module")
def both_sides(files):
    """A function from a text to the (id, bytes) of its tokens on each side, by the libraries alone."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte_of = alignment.token_bytes_of_characters()

    def tokens(text):
        if not text:
            return [], []
        left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            right.append((i, bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        same = all(b"".join(token for _, token in side) == whole for side in (left, right))
        return (left, right) if same else ([], [])

    return tokens


def by_ranges(text, tokens):
    """Links (position, position, id, id) and the printed groups of a text."""
    sides = []
    for side in tokens(text):
        end, ranges = 0, []
        for i, token in side:
            ranges.append((i, end, end := end + len(token)))
        sides.append(ranges)
    left, right = sides
    links = [(m, n, i, k) for m, (i, s, e) in enumerate(left) for n, (k, t, f) in enumerate(right) if s < f and t < e]
    cuts = sorted({e for *_, e in left} & {f for *_, f in right})
    groups = [
        "|".join(",".join(str(i) for i, _, e in side if start < e <= stop) for side in sides)
        for start, stop in zip([0, *cuts], cuts)
    ]
    return links, groups


def expected(texts, tokens):
    found = {key: by_ranges(text, tokens) for key, text in texts.items()}
    counts = Counter((i, k) for links, _ in found.values() for _, _, i, k in links)
    highest = defaultdict(int)
    for (_, k), n in counts.items():
        highest[k] = max(highest[k], n)
    rows = {}
    for key, (links, groups) in found.items():
        left, right = tokens(texts[key])
        rows[key] = (
            len(left), len(right), len(groups), len(links),
            sum(counts[i, k] == highest[k] for *_, i, k in links), sum(counts[i, k] for *_, i, k in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
    return rows


# Made-up texts, among them one that is entered at several places.
TEXTS = dict(enumerate([
    None, "", " ", "a", " a  b ", "line\nline\n\n line", "naïve café 日本語 🙂 ünïcödé", "<|endoftext|> <s> <0x41>", "▁ a▁b",
    "tab\there\x00nul", "internationalisation " * 120, "x" * 1500, "payment of 1234567.89 refused " * 40, "a", "a",
]))


@pytest.mark.parametrize("common", [250_000, 20])
def test_equals_comparison_of_ranges(spark, files, both_sides, common):
    docs = spark.createDataFrame([(k, t, k) for k, t in TEXTS.items()], "doc_id bigint, text string, n_a bigint").repartition(2)
    encoded = alignment.kept(alignment.encode_both(docs, files), "both-ids")
    found = alignment.summarise_alignments(encoded, alignment.token_lengths(files), common)
    assert found.columns == ["doc_id", "n_a", "alignment"]
    assert {row.doc_id: tuple(row.alignment) for row in found.collect()} == expected(TEXTS, both_sides)


def test_links_name_the_tokens(spark, files, both_sides):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    linked = alignment.token_links(alignment.encode_both(docs, files), alignment.token_lengths(files))
    for row in linked.collect():
        links, groups = by_ranges(TEXTS[row.doc_id], both_sides)
        assert [(link.a, link.b) for link in row.links] == [(m, n) for m, n, *_ in links]
        assert sum(link.cut for link in row.links) == len(groups)
        assert [row.a_ids, row.b_ids] == [[i for i, _ in side] for side in both_sides(TEXTS[row.doc_id])]


def test_documents_of_the_odd_tables(spark, odd, both_sides):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{odd}/documents.parquet").collect() if len(row.text or "") < 500}
    few = expected(texts, both_sides)
    found = {row[0]: row for row in alignment.document_alignments(spark, odd).collect()}
    assert all(found[key][1:5] == row[:4] and found[key][-1] == row[-1] for key, row in few.items())


def test_no_documents(spark, files):
    encoded = alignment.encode_both(spark.createDataFrame([], "doc_id bigint, text string"), files)
    assert alignment.summarise_alignments(encoded, alignment.token_lengths(files)).count() == 0


def test_only_empty_documents(spark, files):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string").coalesce(1)
    assert sorted(map(tuple, alignment.encode_both(docs, files).collect())) == [(1, [], []), (2, [], [])]


def test_texts_cut_together_have_the_same_words():
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
    texts = [text for text in TEXTS.values() if text] + [f"a{space} b{space}\nc \n{space}d é" for space in [*spaces, "あ", "\u2010", "🙂"]]
    words, counts = cut_all(pa.array(["left out", *texts], pa.large_string())[1:])
    assert words.to_pylist() == [word for text in texts for word in cut_words(text)]
    assert counts.tolist() == [len(cut_words(text)) for text in texts]


def test_few_words_are_encoded_at_a_time():
    words, sizes = [f" {i}" for i in range(1000)], []

    def encode(text):
        sizes.append(text.count(" "))
        return [int(word) for word in text.split()]

    found = [ids for _, ids, _ in encode_joined(words, np.arange(1000), encode, np.ones(1000, bool))]
    assert np.concatenate(found).tolist() == list(range(1000))
    assert max(sizes) <= 100


def test_latin_words_are_encoded_as_the_library_does(files):
    with open(files[0], "rb") as file:
        coder = alignment.ByteTokens(file.read())
    words = [f" {part}" for i in range(33, 0x250) for c in [chr(i)] if not c.isspace() for part in (c, f"a{c}b", f"1{c}2", f"-{c}'s", f"{c}{c}")]
    assert coder.quick is not None and sum(alignment.LATIN_WORD.fullmatch(word) is not None for word in words) > 2000
    found = [None] * len(words)
    for places, ids, sizes in coder.encode(words):
        for place, part in zip(places, np.split(ids, np.cumsum(sizes)[:-1])):
            found[place] = part.tolist()
    assert found == [coder.model.encode(word, add_special_tokens=False).ids for word in words]
