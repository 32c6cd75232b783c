"""Phrases of two to five words that occur together more often than their parts suggest.

Every prefix has a stripe: a counter of the words that follow it. Stripes of different
texts merge by adding them word by word. One structure then answers everything: an entry
is the count of the prefix with one more word, the entries of the stripes before it count
the parts of a phrase, and the largest entry that extends a phrase by a word tells whether
a longer phrase says the same. A stripe is stored as one row per next word, so even the
stripe of the most frequent prefix merges in many tasks.

The stripes of prefixes of one, two, three and four words follow from one pass over the
texts each. A pass counts only what can still be frequent: both the prefix and the words
after its first one must be frequent phrases. A filter of fixed size says so; it may let
others through, which costs work but changes no count. Pairs of frequent words are so many
that their hashes are counted first, which takes half the room.

Null texts have no words; texts without a language count under ``und``. Rows may repeat;
each counts. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.tables import kept, small_batches
from txnwatch.llm.word_codes import blocks
from txnwatch.llm.words import word_hashes

LONGEST = 5
#: Marks a break between pieces of text; the byte never occurs in UTF-8.
BREAK = b"\xff"
#: A-Z in lower case; marks that end a piece become breaks and tabs spaces.
PLAIN = bytes(
    ord(BREAK) if chr(byte) in ".,;:!?\n\v\f\r" else 32 if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte
    for byte in range(256)
)


def _mix(start: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    mixed = (start ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


class PhraseFilter:
    """Tells which hashes may belong to frequent phrases, in 2**27 bits whatever their number."""

    SLOTS = 2**21

    def __init__(self, slots: np.ndarray, bits: np.ndarray):
        self.words = np.zeros(self.SLOTS, np.uint64)
        self.words[slots] = bits.astype(np.int64).view(np.uint64)

    @classmethod
    def places(cls, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Two places of each hash: a slot and a bit in it."""
        for part in (hashes, hashes >> np.uint64(32)):
            yield (part >> np.uint64(6)) % np.uint64(cls.SLOTS), np.uint64(1) << (part & np.uint64(63))

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([(self.words[slot] & bit) != 0 for slot, bit in self.places(hashes)])


def hash_filter(hashes: DataFrame) -> PhraseFilter:
    """The filter of a table with the column ``hash``."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots, bits in PhraseFilter.places(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(bits.view(np.int64))], names=["slot", "bits"])

    # At most one row per slot reaches the driver: 24 MB.
    table = hashes.select("hash").mapInArrow(placed, "slot int, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    return PhraseFilter(table.column("slot").to_numpy(), table.column("bits").to_numpy())


def phrase_filter(phrases: DataFrame) -> PhraseFilter:
    """The filter of a table of phrases ``(lang, phrase)`` with equally many words each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = word_hashes([lang.encode() for lang in batch.column(0).to_pylist()])
            for column in zip(*[phrase.encode().split(b" ") for phrase in batch.column(1).to_pylist()]):
                hashes = _mix(hashes, word_hashes(column))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["hash"])

    return hash_filter(phrases.select("lang", "phrase").mapInArrow(hashed, "hash bigint"))


def _cut(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words and breaks of a text, and where each starts."""
    data = np.frombuffer(text.translate(PLAIN), np.uint8)
    solid, broken = data != 32, data == BREAK[0]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | broken[:-1] | broken[1:]
    starts = np.flatnonzero(begins)
    # Without the spaces, each word ends where the next one starts.
    places = np.append(np.cumsum(solid)[starts] - 1, np.count_nonzero(solid)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[solid])]), starts


def _coded(langs: list[str], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[str], pa.Array]:
    """The words of all texts and breaks between them as codes, each word's language, and what the codes stand for.

    Texts of a language follow one another. A break comes first, so its code is 0.
    """
    grouped: dict[str, list[bytes]] = {}
    for lang, text in zip(langs, texts):
        grouped.setdefault(lang, []).append(text)
    parts = [b"\n".join([*group, b""]) for group in grouped.values()]
    words, starts = _cut(b"\n" + b"".join(parts))
    coded = words.dictionary_encode()
    ends = np.cumsum([len(part) for part in parts])
    return coded.indices.to_numpy().astype(np.int64), np.searchsorted(ends, starts), list(grouped), coded.dictionary


def _likely(codes: np.ndarray, tongue: np.ndarray, tongues: list[str], distinct: pa.Array, length: int,
            frequent: PhraseFilter | None) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``length`` words start whose parts may be frequent, and their hashes."""
    breaks = np.concatenate([[0], np.cumsum(codes == 0)])
    at = np.flatnonzero(breaks[length:] == breaks[:-length])
    if frequent is None or not len(at):
        return at, np.empty(0, np.uint64)
    hashed = word_hashes(distinct.to_numpy(zero_copy_only=False))[codes]
    parts = word_hashes([lang.encode() for lang in tongues])[tongue[: len(codes) - length + 2]]
    for i in range(length - 1):
        parts = _mix(parts, hashed[i : i + len(parts)])
    known = frequent.may_have(parts)
    at = at[known[at] & known[at + 1]]
    return at, _mix(parts[at], hashed[at + length - 1])


def _block_stripes(langs: list[str], texts: list[bytes], length: int, frequent: PhraseFilter | None,
                   whole: PhraseFilter | None) -> pa.RecordBatch:
    """The stripes that a block of texts adds to prefixes of ``length - 1`` words."""
    codes, tongue, tongues, distinct = _coded(langs, texts)
    at, hashes = _likely(codes, tongue, tongues, distinct, length, frequent)
    if whole is not None and len(at):
        at = at[whole.may_have(hashes)]

    # A prefix and its next word are one number; prefixes are numbered anew after each word.
    prefix = tongue[at]
    for i in range(length - 1):
        prefix = np.unique(prefix * len(distinct) + codes[at + i], return_inverse=True)[1]
    _, first, counts = np.unique(prefix * len(distinct) + codes[at + length - 1], return_index=True, return_counts=True)
    at = at[first]
    column = [distinct.take(pa.array(codes[at + i])) for i in range(length)]
    begun = pc.binary_join_element_wise(*column[:-1], b" ") if length > 1 else pa.array([b""] * len(at), pa.binary())
    lang = pa.array(tongues, pa.string()).take(pa.array(tongue[at]))
    return pa.RecordBatch.from_arrays(
        [lang, begun.cast(pa.string()), column[-1].cast(pa.string()), pa.array(counts, pa.int64())], names=["lang", "prefix", "next", "n"]
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _text_blocks(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts of at most ``most`` bytes at a time; a longer text comes alone."""
    for batch in batches:
        for part in blocks(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), most):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows.column(0).to_pylist(), rows.column(1).to_pylist()


def frequent_hashes(docs: DataFrame, length: int, frequent: PhraseFilter, least: int) -> DataFrame:
    """``hash`` of all phrases that occur ``least`` times, and of few others that share a hash."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _text_blocks(batches):
            _, hashes = _likely(*_coded(langs, texts), length, shared.value)
            distinct, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())], names=["hash", "n"])

    found = _texts(docs).mapInArrow(counted, "hash bigint, n bigint")
    return found.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def stripes(docs: DataFrame, length: int, frequent: PhraseFilter | None = None, whole: PhraseFilter | None = None) -> DataFrame:
    """``(lang, prefix, next, n)``: the merged stripes of prefixes of ``length - 1`` words.

    With ``frequent``, only phrases whose prefix and whose words after the first pass that
    filter are counted; with ``whole``, only those that pass it themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, whole))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _text_blocks(batches):
            yield _block_stripes(langs, texts, length, *shared.value)

    found = _texts(docs).mapInArrow(counted, "lang string, prefix string, next string, n bigint")
    return found.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))


def _part(phrase: Column, first: int, length: Column | int) -> Column:
    """``length`` words of a phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def _best(scored: DataFrame, most: int) -> DataFrame:
    """Each language's first ``most`` phrases with their rank.

    A language is first ranked in shares, each in a task of its own; only the best of each share meet.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    shares = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    within = Window.partitionBy("lang", "share").orderBy(*order)
    chosen = shares.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= most).drop("share")
    return chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 100, same: int = 100, most: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of each language.

    A phrase occurs ``a >= least`` times among ``n`` words. Cut in two, its parts occur
    ``l`` and ``r`` times, and ``score`` is ``floor(1000 * a * n / (l * r))`` at the cut
    where that is lowest, the first one of equals. A phrase is left out if a longer one
    that contains it is frequent and has at least ``same`` percent of its occurrences.
    """
    words = kept(stripes(docs, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    entry = F.struct("lang", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat("prefix", F.lit(" "), "next")).alias("phrase"), F.col("n").alias("a"))
    levels = [kept(words.where(F.col("n") >= least).select(entry.alias("e")).select("e.*"), "phrases-1")]
    for length in range(2, LONGEST + 1):
        frequent = phrase_filter(levels[-1])
        whole = hash_filter(frequent_hashes(docs, length, frequent, least)) if length == 2 else None
        found = stripes(docs, length, frequent, whole).where(F.col("n") >= least)
        levels.append(kept(found.select(entry.alias("e")).select("e.*"), f"phrases-{length}"))

    # The longest phrase that contains another one and repeats it also does so one word longer.
    longer = reduce(DataFrame.unionByName, levels[2:])
    size = F.size(F.split("phrase", " "))
    extended = longer.select(
        "lang", F.explode(F.array(_part(F.col("phrase"), 1, size - 1), _part(F.col("phrase"), 2, size - 1))).alias("phrase"), F.col("a").alias("longest")
    )
    extended = extended.groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    candidates = reduce(DataFrame.unionByName, levels[1:]).join(extended, ["lang", "phrase"], "left")
    candidates = candidates.where(F.coalesce(F.col("longest") * 100 < F.col("a") * same, F.lit(True))).drop("longest")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", _part(F.col("phrase"), 1, F.col("cut")).alias("left"), _part(F.col("phrase"), F.col("cut") + 1, size).alias("right"))
    counts = reduce(DataFrame.unionByName, levels[:-1])
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Products need up to 38 digits.
    score = F.expr("(1000BD * cast(a AS decimal(17, 0)) * cast(n AS decimal(17, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    return _best(lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score"), most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    with small_batches(spark):
        return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))
