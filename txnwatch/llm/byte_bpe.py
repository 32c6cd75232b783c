"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens. A minimal perfect hash resolves those that are
tokens of the vocabulary themselves. The others start as single bytes in a linked
list, and a heap picks the adjacent pair with the lowest rank, the leftmost first,
until no pair is a token. Pre-tokens seen before in the same Python worker are
answered from a bounded memo.

Null and empty texts have no ids and decode to nothing. Equal texts get equal ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from txnwatch.llm.word_codes import blocks

#: English contractions, then runs of letters, digits or other marks with one space before, then white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VOCABULARY = "byte_bpe_50k.tiktoken"
ENCODED = StructType(
    [
        StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType()),
        StructField("ids", BinaryType()),
    ]
)


class PerfectHash:
    """A minimal perfect hash: each of ``n`` keys has a slot of its own below ``n``.

    Keys fall into small buckets. A bucket stores the one displacement that sends
    all of its keys to free slots; a bucket of one key stores its slot as ``-1 - slot``.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 2)
        self.shift = np.zeros(self.buckets, np.int64)
        self.keys: list[bytes | None] = [None] * self.size
        hashes = {key: xxh3_64_intdigest(key) for key in keys}
        filed: dict[int, list[bytes]] = {}
        for key, value in hashes.items():
            filed.setdefault(value % self.buckets, []).append(key)
        free = np.ones(self.size, bool)
        for bucket, members in sorted(filed.items(), key=lambda item: (-len(item[1]), item[0])):
            if len(members) == 1:
                break
            shift = 0
            while True:
                slots = {self._slot(hashes[key], shift) for key in members}
                if len(slots) == len(members) and all(free[slot] for slot in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for key in members:
                slot = self._slot(hashes[key], shift)
                self.keys[slot], free[slot] = key, False
        rest = iter(np.flatnonzero(free))
        for bucket, members in sorted(filed.items()):
            if len(members) == 1:
                slot = int(next(rest))
                self.shift[bucket], self.keys[slot] = -1 - slot, members[0]
        self.shift = self.shift.tolist()

    def _slot(self, value: int, shift: int) -> int:
        return (((value >> 20) ^ (shift * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFF)) * 0xD6E8FEB8 >> 17) % self.size

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 when it isn't one of the keys."""
        value = xxh3_64_intdigest(key)
        shift = self.shift[value % self.buckets]
        slot = -1 - shift if shift < 0 else self._slot(value, shift)
        return slot if self.keys[slot] == key else -1


class Memo:
    """The ids of recent keys: at most ``size`` young ones and as many from the generation before."""

    def __init__(self, size: int):
        self.size = size
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def get(self, key: str) -> bytes | None:
        ids = self.young.get(key)
        if ids is None and (ids := self.old.get(key)) is not None:
            self.put(key, ids)
        return ids

    def put(self, key: str, ids: bytes) -> None:
        if len(key) > 64:
            return
        if len(self.young) >= self.size:
            self.old, self.young = self.young, {}
        self.young[key] = ids


class BytePairCoder:
    """Encodes and decodes by the lines ``base64(token) rank`` of a vocabulary file."""

    def __init__(self, lines: list[bytes], memo_size: int = 100_000):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.whole = PerfectHash(list(self.ranks))
        self.rank_at = [self.ranks[key] for key in self.whole.keys]
        self.words, self.pieces = Memo(memo_size), Memo(memo_size)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        A space between two other characters always starts a pre-token, so a text
        can be encoded word by word. Where spaces meet other white space or an end
        of the text, the pattern has to see the whole text.
        """
        first, *words = text.split(" ")
        if not all([first, *words]) or text[0].isspace() or text[-1].isspace():
            return self._pieces(text)
        found = list(map(self.words.young.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                if word[0].isspace() or word[-1].isspace() or (words[i - 1] if i else first)[-1].isspace():
                    return self._pieces(text)
                found[i] = self.words.get(word)
                if found[i] is None:
                    found[i] = self._pieces(" " + word)
                    self.words.put(word, found[i])
        return self._pieces(first) + b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _pieces(self, text: str) -> bytes:
        """Cut by the pattern and look every pre-token up."""
        found = []
        for piece in SPLIT.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                key = piece.encode()
                slot = self.whole.slot(key)
                ids = np.array([self.rank_at[slot]] if slot >= 0 else self._merge(key), "<u4").tobytes()
                self.pieces.put(piece, ids)
            found.append(ids)
        return b"".join(found)

    def _merge(self, key: bytes) -> list[int]:
        """Join the bytes of a pre-token pair by pair, lowest rank first."""
        rank_of, end = self.ranks.get, len(key)
        # Part i runs from byte i to byte after[i]; before[i] is where its left neighbour starts.
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i, i + 2) for i in range(end - 1) if (rank := rank_of(key[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            middle = after[left]
            if middle < 0 or middle >= end or after[middle] != stop:
                continue
            after[left], after[middle] = stop, -1
            if stop < end:
                before[stop] = left
                if (rank := rank_of(key[left : after[stop]])) is not None:
                    heapq.heappush(heap, (rank, left, after[stop]))
            if (previous := before[left]) >= 0 and (rank := rank_of(key[previous:stop])) is not None:
                heapq.heappush(heap, (rank, previous, stop))
        ids, at = [], 0
        while at < end:
            ids.append(self.ranks[key[at : after[at]]])
            at = after[at]
        return ids


def read_coder(path: str) -> BytePairCoder:
    """A coder for a rank file, which only the driver reads."""
    with open(path, "rb") as file:
        return BytePairCoder(file.read().splitlines())


def encoded_parts(coder: BytePairCoder, batches: Iterator[pa.Array], keep_ids: bool = True,
                  most: int = 500_000) -> Iterator[pa.Array]:
    """The structs of ``encode_texts`` for texts of at most ``most`` bytes at a time; a longer text comes alone.

    A batch may hold 10,000 long texts. Only a part of them, and of their ids, is in memory as Python objects.
    """
    for batch in batches:
        for part in blocks(pc.binary_length(batch.fill_null("")).to_numpy(zero_copy_only=False), most):
            ids = [coder.encode(text or "") for text in batch[part].to_pylist()]
            columns = [
                pa.array([len(one) // 4 for one in ids], pa.int64()),
                pa.array([hashlib.sha256(one).hexdigest() for one in ids], pa.string()),
                pa.array([hashlib.sha256(coder.decode(one)).hexdigest() for one in ids], pa.string()),
                pa.array(ids if keep_ids else [None] * len(ids), pa.binary()),
            ]
            yield pa.StructArray.from_arrays(columns, ENCODED.names)


def encode_texts(docs: DataFrame, coder: BytePairCoder, keep_ids: bool = True) -> DataFrame:
    """``docs`` with the struct ``bpe``: ``n_tokens``, the hashes of ids and decoded bytes, and ``ids``.

    A column of that name is replaced. ``ids`` holds little-endian unsigned 32-bit
    integers, null unless ``keep_ids``. The coder, a few MB, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded_parts(shared.value, batches, keep_ids)

    return docs.withColumn("bpe", encoded("text"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the vocabulary file; the environment variable
    ``TOKENIZER_DIR`` names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, read_coder(os.path.join(folder, VOCABULARY)), keep_ids=False)
    return encoded.select("doc_id", "bpe.n_tokens", "bpe.ids_sha256", "bpe.decoded_sha256")
