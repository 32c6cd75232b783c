"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens of both sides that cover a common byte are linked. Where tokens of both sides end
at the same byte, the text is cut; between two cuts lies a group. The whole corpus then
tells how often two ids are linked, which shows the counterpart of an id in the other
vocabulary.

A block of texts is merged in lockstep: one NumPy vector holds, for every text, the
current token of each side, and every step advances all of them at once. Texts that are
done leave the vector; a long text is entered at several places, so that it doesn't keep
the others waiting.

Texts that are null or empty, or whose tokens don't spell the text with one space before
it, have no tokens, groups or links. Rows may repeat; each is counted. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from txnwatch.llm.byte_bpe import SPLIT
from txnwatch.llm.tables import kept, small_batches
from txnwatch.llm.word_codes import SPACED_WORD, Encoded, WordCodes, blocks, cut_all, encode_joined, encode_listed, splits_at_spaces, text_bytes

TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SPACE = "▁"
#: One word of ASCII and Latin characters with a space before it. Libraries agree which of these are letters and digits.
LATIN_WORD = re.compile(r" [!-~\u00a1-\u024f]+")
#: A text is entered anew after so many bytes.
LANE = 512


def token_bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for
    the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE of a ``tokenizers`` file; special strings in a text are plain text."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(content.decode())
        self.model.encode_special_tokens = True
        self.by_word = splits_at_spaces(content)
        byte_of = token_bytes_of_characters()
        vocabulary = self.model.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

        # Of Latin words, tiktoken makes the same ids several times faster, given that merges are listed by id.
        self.opens = np.array([token[:1] == b" " for token in self.tokens])
        merged = [b"".join(bytes(byte_of[c] for c in part) for part in merge) for merge in json.loads(content)["model"]["merges"]]
        ids = {token: i for i, token in enumerate(self.tokens)}
        self.quick = None
        if self.by_word and [ids[token] for token in merged] == list(range(256, 256 + len(merged))):
            ranks = {token: i for i, token in enumerate(self.tokens[: 256 + len(merged)])}
            self.quick = tiktoken.Encoding("words", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> Iterator[Encoded]:
        """The ids of words or texts."""
        quick = np.zeros(len(words), bool)
        if self.by_word and self.quick is not None:
            quick[:] = [LATIN_WORD.fullmatch(word) is not None for word in words]
            yield from encode_joined(words, np.flatnonzero(quick), self.quick.encode_ordinary, self.opens)
        yield from encode_listed(words, np.flatnonzero(~quick), self._one_by_one)

    def _one_by_one(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.model.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokens:
    """A ``sentencepiece`` model, which itself puts a space before a text."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        # No piece may reach over the start of a word.
        self.by_word = not any(re.search(rf"[^\s{SPACE}][ \n{SPACE}]|{SPACE}\n", piece) for piece in pieces)
        self.space = self.model.piece_to_id(SPACE)
        self.opens = np.array([token[:1] == b" " for token in self.tokens])

    def encode(self, words: list[str]) -> Iterator[Encoded]:
        """The ids of words with the white space before them, or of texts with a space before them."""
        quick = np.array([self.by_word and SPACED_WORD.fullmatch(word) is not None and SPACE not in word for word in words], bool)
        yield from encode_joined(words, np.flatnonzero(quick), lambda text: self.model.encode(text[1:]), self.opens)
        yield from encode_listed(words, np.flatnonzero(~quick), self._with_space)

    def _with_space(self, words: list[str]) -> list[list[int]]:
        """The model puts a space before every word; it is taken off where the text has none."""
        found = self.model.encode([word[1:] if word[0] == " " else word for word in words], num_threads=1)
        return [
            (ids or [self.space]) if word[0] == " " else ids[1:] if ids[0] == self.space else ids
            for word, ids in zip(words, found)
        ]


@dataclass
class Alignment:
    """Links of a block of texts, in order: positions in the block's tokens of each side, and where groups end."""

    a: np.ndarray
    b: np.ndarray
    cut: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray, text_ends: np.ndarray) -> Alignment:
    """Link the tokens of a block whose texts lie one after the other, given the end byte of each token and text."""
    starts = np.concatenate([[0], text_ends[:-1]])[text_ends > np.concatenate([[0], text_ends[:-1]])]
    lengths = np.diff(starts, append=text_ends[-1] if len(text_ends) else 0)
    lanes = -(-lengths // LANE)
    first = np.cumsum(lanes) - lanes
    starts = np.repeat(starts, lanes) + LANE * (np.arange(lanes.sum()) - np.repeat(first, lanes))
    stops = np.append(starts[1:], text_ends[-1:])
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    # A pair that begins before its lane belongs to the lane before.
    begin_a, begin_b = np.concatenate([[0], ends_a]), np.concatenate([[0], ends_b])
    begun = np.maximum(begin_a[a], begin_b[b]) < starts

    # A step moves one pointer on, or both at a cut, so no two links have the same sum of positions.
    linked = np.full(len(ends_a) + len(ends_b), -1, np.int64)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        if begun is None:
            linked[a + b] = a
        else:
            linked[(a + b)[~begun]] = a[~begun]
            begun = None
        next_a, next_b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = np.minimum(end_a, end_b) < stops
        if going.all():
            a, b = next_a, next_b
        else:
            a, b, stops = next_a[going], next_b[going], stops[going]
    at = np.flatnonzero(linked >= 0)
    a = linked[at]
    b = at - a
    return Alignment(a, b, ends_a[a] == ends_b[b])


def _encoded(texts: pa.LargeStringArray, coders: tuple, words: WordCodes) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each side, the ids of all texts one after the other and the number of each text's ids."""
    if not all(coder.by_word for coder in coders):
        parts = [list(coder.encode(texts.to_pylist())) for coder in coders]
        return [
            (np.concatenate([np.empty(0, np.int32), *[ids for _, ids, _ in side]]), np.concatenate([np.empty(0, np.int64), *[sizes for *_, sizes in side]]))
            for side in parts
        ]
    cut, counts = cut_all(texts)
    cut = cut.dictionary_encode()
    codes = words.look_up(cut.dictionary.to_numpy(zero_copy_only=False).tolist())[cut.indices.to_numpy()]
    ends = np.cumsum(counts)
    summed = [np.concatenate([[0], np.cumsum(side.lengths[codes])])[ends] for side in words.sides]
    return [(side.ids(codes), np.diff(total, prepend=0)) for side, total in zip(words.sides, summed)]


def _joined(tokens: pa.LargeBinaryArray, ids: np.ndarray, counts: np.ndarray) -> Iterator[memoryview]:
    """The bytes of each text's tokens, given the ids of all texts and how many each has."""
    data, bounds = text_bytes(tokens.take(pa.array(ids)))
    bounds, data = bounds[np.concatenate([[0], np.cumsum(counts)])].tolist(), memoryview(data)
    return (data[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def encode_both(docs: DataFrame, tokenizers: tuple[str, str], text: str = "text", block_chars: int = 500_000) -> DataFrame:
    """The other columns of ``docs`` with the lists of ids ``a_ids`` and ``b_ids``, which replace columns of that name.

    ``tokenizers`` are files that the driver reads: a byte-level BPE (``.json``) and a
    piece model (``.model``). Both lists are empty where the tokens don't spell the text.
    """
    contents = []
    for path in tokenizers:
        with open(path, "rb") as file:
            contents.append(file.read())
    others = [field for field in docs.schema.fields if field.name not in (text, "a_ids", "b_ids")]
    schema = StructType([*others, *[StructField(name, ArrayType(IntegerType())) for name in ("a_ids", "b_ids")]])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = ByteTokens(contents[0]), PieceTokens(contents[1])
        for coder in coders:
            coder.by_word = all(one.by_word for one in coders)
        words = WordCodes(*[coder.encode for coder in coders], most=3_000_000)
        tokens = [pa.array(coder.tokens, pa.large_binary()) for coder in coders]
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        for batch in batches:
            sizes = pc.utf8_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(zero_copy_only=False)
            for part in blocks(sizes, block_chars):
                rows = batch.slice(part.start, part.stop - part.start)
                bodies = rows.column(rows.num_columns - 1).cast(pa.large_string())
                full = np.flatnonzero(pc.binary_length(bodies).fill_null(0))
                texts = pc.binary_join_element_wise(space, bodies.take(pa.array(full)), nothing)
                sides = _encoded(texts, coders, words)
                data, bounds = text_bytes(texts)
                bounds, data = bounds.tolist(), memoryview(data)
                good = np.ones(len(full), bool)
                for (ids, counts), known in zip(sides, tokens):
                    spelt = zip(_joined(known, ids, counts), bounds, bounds[1:])
                    good &= np.fromiter((found == data[start:stop] for found, start, stop in spelt), bool, len(full))
                lists = []
                for ids, counts in sides:
                    sizes = np.zeros(len(rows), np.int64)
                    sizes[full] = counts * good
                    lists.append(_lists(ids[np.repeat(good, counts)], sizes))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *lists], names=schema.names)

    return docs.select(*[f"`{field.name}`" for field in others], text).mapInArrow(encoded, schema)


def _numbers(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]):
    """Ids, their texts' sizes and their alignment, for a batch that ends with ``a_ids`` and ``b_ids``."""
    lists = [batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)]
    ids = [side.flatten().to_numpy(zero_copy_only=False) for side in lists]
    counts = [np.diff(side.offsets.to_numpy()) for side in lists]
    ends = [np.cumsum(length[i]) for length, i in zip(lengths, ids)]
    text_ends = np.concatenate([[0], ends[0]])[np.cumsum(counts[0])]
    return ids, counts, align(*ends, text_ends)


def _slices(batches: Iterator[pa.RecordBatch], tokens: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded work."""
    for batch in batches:
        sizes = np.diff(batch.column(batch.num_columns - 1).offsets.to_numpy())
        for part in blocks(sizes, tokens):
            yield batch.slice(part.start, part.stop - part.start)


def _pair_rows(ids: list[np.ndarray], found: Alignment) -> np.ndarray:
    """Both ids of every link in one number."""
    return ids[0][found.a].astype(np.int64) << 32 | ids[1][found.b]


def token_lengths(tokenizers: tuple[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of bytes of each token of both vocabularies."""
    lengths = []
    for kind, path in zip((ByteTokens, PieceTokens), tokenizers):
        with open(path, "rb") as file:
            lengths.append(np.array([len(token) for token in kind(file.read()).tokens]))
    return tuple(lengths)


def token_links(encoded: DataFrame, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``encoded`` with ``links``: pairs of positions in ``a_ids`` and ``b_ids``, and whether both tokens end together."""
    others = [field for field in encoded.schema.fields if field.name not in ("a_ids", "b_ids", "links")]
    ids = [encoded.schema["a_ids"], encoded.schema["b_ids"]]
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cut", pa.bool_())])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*others, *ids]) + ", links array<struct<a: int, b: int, cut: boolean>>"

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, counts, found = _numbers(batch, lengths)
            text_of = np.repeat(np.arange(len(batch)), counts[0])[found.a]
            firsts = [np.cumsum(sizes) - sizes for sizes in counts]
            values = pa.StructArray.from_arrays(
                [pa.array(found.a - firsts[0][text_of], pa.int32()), pa.array(found.b - firsts[1][text_of], pa.int32()), pa.array(found.cut)],
                fields=list(link),
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=len(batch)))])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "links"])

    return encoded.select(*[f"`{field.name}`" for field in others], "a_ids", "b_ids").mapInArrow(linked, schema)


def linked_ids(encoded: DataFrame, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(pair, n, best)``: how many links of the corpus hold an id pair, and whether its B id has no more frequent one.

    ``pair`` is the A id times 2**32 plus the B id. The A ids linked with one B id are
    at most the A vocabulary, so a window over them is bounded.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, _, found = _numbers(batch, lengths)
            pairs, times = np.unique(_pair_rows(ids, found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times, pa.int64())], names=["pair", "n"])

    counts = encoded.select("a_ids", "b_ids").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_b))


def _group_digests(ids: list[np.ndarray], counts: list[np.ndarray], found: Alignment, printed: pa.LargeBinaryArray):
    """Each text's number of groups and the SHA-256 of its groups, written ``a1,a2|b1;a3|b2,b3``.

    ``printed`` holds all ids as written within and at the end of a group, for side A and then for side B.
    """
    group = np.cumsum(found.cut) - found.cut  # of each link
    group_of = []
    for side, sizes in zip((found.a, found.b), counts):
        of = np.zeros(sizes.sum(), np.int64)
        of[side] = group
        group_of.append(of)
    sizes = [np.bincount(of, minlength=found.cut.sum()) for of in group_of]
    # A group's tokens of side A come first, then those of side B.
    places = [
        np.arange(len(group_of[0])) + (np.cumsum(sizes[1]) - sizes[1])[group_of[0]],
        np.arange(len(group_of[1])) + np.cumsum(sizes[0])[group_of[1]],
    ]
    order = np.empty(len(places[0]) + len(places[1]), np.int64)
    vocabulary = len(printed) // 4
    for side, (of, place) in enumerate(zip(group_of, places)):
        last = np.append(of[1:] != of[:-1], True)[: len(of)]
        order[place] = ids[side] + vocabulary * (2 * side + last)
    digests = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in _joined(printed, order, counts[0] + counts[1])]
    text_of = np.repeat(np.arange(len(counts[0])), counts[0])[found.a]
    return np.bincount(text_of[found.cut], minlength=len(counts[0])), digests


def summarise_alignments(encoded: DataFrame, lengths: tuple[np.ndarray, np.ndarray], common: int = 250_000) -> DataFrame:
    """The other columns of a written table of ids with the struct ``alignment``.

    It holds the numbers of tokens, groups and links, the links whose pair is the most
    frequent one of its B id (``n_best``), the sum of the links' corpus-wide counts
    (``count_sum``) and the digest of the groups (``groups_sha256``).

    Pairs that hold at least one in ``common`` of all links, at most ``common`` pairs, go
    to every task. The others are looked up by a shuffle.
    """
    spark = encoded.sparkSession
    pairs = kept(linked_ids(encoded, lengths), "linked-ids")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") * F.lit(common) >= F.lit(total)
    known = pairs.where(frequent).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([known.column(i).to_numpy() for i in range(3)])

    doc = F.struct(*[F.col(f"`{name}`") for name in encoded.columns if name not in ("a_ids", "b_ids")])
    columns = encoded.select(doc.alias("doc"), "a_ids", "b_ids")
    figures = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    schema = StructType([columns.schema["doc"], *figures, StructField("groups_sha256", StringType()), StructField("rare", ArrayType(LongType()))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, best = shared.value
        printed = pa.array([b"%d%s" % (i, end) for end in (b",", b"|", b",", b";") for i in range(max(map(len, lengths)))], pa.large_binary())
        for batch in _slices(batches):
            ids, counts, found = _numbers(batch, lengths)
            n_groups, digests = _group_digests(ids, counts, found, printed)
            text_of = np.repeat(np.arange(len(batch)), counts[0])[found.a]
            links = _pair_rows(ids, found)
            distinct, inverse = np.unique(links, return_inverse=True)
            at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
            shown = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
            sums = np.where(shown, times[at], 0)[inverse] if len(keys) else np.zeros(len(links), np.int64)
            bests = (shown & best[at])[inverse] if len(keys) else np.zeros(len(links), bool)
            ends = np.cumsum(np.bincount(text_of, minlength=len(batch)))
            rare = ~shown[inverse]

            def per_text(values):
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0)

            offsets = np.concatenate([[0], np.cumsum(per_text(rare))])
            sums_of = [counts[0], counts[1], n_groups, np.diff(ends, prepend=0), per_text(bests), per_text(sums)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(values, pa.int64()) for values in sums_of],
                    pa.array(digests),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links[rare])),
                ],
                names=schema.names,
            )

    summaries = columns.mapInArrow(summed, schema)
    summary = [field.name for field in figures] + ["groups_sha256"]
    rows = kept(
        summaries.select("doc", F.struct(*summary).alias("alignment"), "rare", F.monotonically_increasing_id().alias("row")),
        "alignments",
    )
    links = rows.select("row", F.explode("rare").alias("pair"))
    # No pair left holds more links than total / common, so the shuffle has no large key.
    rest = (
        links.join(pairs.where(~frequent), "pair")
        .groupBy("row")
        .agg(F.sum("n").alias("more_sum"), F.count_if("best").alias("more_best"))
    )
    whole = {
        "n_best": F.col("alignment.n_best") + F.coalesce("more_best", F.lit(0)),
        "count_sum": F.col("alignment.count_sum") + F.coalesce("more_sum", F.lit(0)),
    }
    complete = F.struct(*[whole.get(name, F.col(f"alignment.{name}")).alias(name) for name in summary])
    return rows.join(rest, "row", "left").select("doc.*", complete.alias("alignment"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document.

    ``tokenizer_dir`` holds both tokenizer files; the environment variable
    ``TOKENIZER_DIR`` names it by default.
    """
    files = tuple(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in TOKENIZERS)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    with small_batches(spark):
        encoded = kept(encode_both(docs, files), "both-ids")
        return summarise_alignments(encoded, token_lengths(files)).select("doc_id", "alignment.*")
