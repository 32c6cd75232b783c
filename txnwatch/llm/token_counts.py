"""Token counts of texts, kept in a cache that is looked up by digests.

A count is stored under the digest of the text and the digest of the tokenizer, so that
equal texts are encoded once, and never again while the cache is kept and the tokenizer
stays the same. Each run joins its texts with the cache, encodes one text of each digest
that isn't there and appends the new counts.

Null counts as an empty text, which has no tokens. Rows may repeat and may lack an id;
each gets its count. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.tables import join_shared, kept, small_enough
from txnwatch.llm.word_codes import WordCodes, blocks, cut_words, encode_listed, splits_at_spaces
from txnwatch.session import fresh_dir

TOKENIZER = "byte_bpe_50k.json"
#: Texts with more tokens don't fit the context of the smallest models trained on the corpus.
LIMIT = 1024
STORED = "digest binary, n_tokens bigint, tokenizer string"


def text_encoder(name: str, content: bytes) -> tuple[Callable[[list[str]], list], bool]:
    """``encode(texts)`` of a tokenizer file, and whether it may be given the words of a text one by one.

    Files ending in ``.json`` are read by ``tokenizers``, those in ``.model`` by
    ``sentencepiece``. No token is added before or after a text, and none is cut off.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: model.encode(texts, num_threads=1), False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        lambda texts: [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        splits_at_spaces(content),
    )


def token_counter(name: str, content: bytes, block_chars: int = 2_000_000):
    """A pandas UDF that counts the tokens of whole texts."""

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, by_word = text_encoder(name, content)
        words = WordCodes(lambda new: encode_listed(new, np.arange(len(new)), encode))
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for part in blocks(texts.str.len().to_numpy(np.int64), block_chars):
                if not by_word:
                    counts[part] = [len(ids) for ids in encode(texts[part].tolist())]
                    continue
                cut = [cut_words(text) for text in texts[part]]
                sizes = words.look_up(list(chain.from_iterable(cut)))
                ends = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
                summed = np.concatenate([[0], np.cumsum(words.sides[0].lengths[sizes])])[ends]
                counts[part] = np.diff(summed, prepend=0)
            yield pd.Series(counts)

    return counted


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The other columns of ``docs`` with the struct ``tokens``: ``n_bytes`` of UTF-8 and ``n_tokens``.

    ``tokenizer`` is a file that the driver reads; ``cache`` is a folder that all runs
    and tokenizers can share. ``key`` should tell rows apart; equal keys cost repeated
    work only. A column named ``tokens`` is replaced. Runs that overlap may both store a
    count, which does no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(body, 256))
    others = F.struct(*[F.col(c) for c in docs.columns if c not in (text, "tokens")])
    rows = kept(
        docs.select(others.alias("row"), digest.alias("digest"), F.octet_length(body).cast("long").alias("n_bytes")),
        "text-digests",
    )
    contents = kept(rows.groupBy("digest").agg(F.min(f"row.{key}").alias("key"), F.count("*").alias("copies")), "contents")

    spark.createDataFrame([], STORED).write.mode("append").partitionBy("tokenizer").parquet(cache)
    stored = spark.read.schema(STORED).parquet(cache).where(F.col("tokenizer") == version)
    # Only texts that no run has counted go on; of equal ones, the row with the smallest key.
    missing = kept(contents.join(stored, "digest", "left_anti").select("digest", "key"), "uncounted")
    texts = docs.select(digest.alias("digest"), F.col(key).alias("own"), body.alias("body")).join(
        small_enough(missing, 500_000).withColumnRenamed("digest", "wanted"),
        (F.col("digest") == F.col("wanted")) & F.col("own").eqNullSafe(F.col("key")),
        "left_semi",
    )
    counter = token_counter(os.path.basename(tokenizer), content)
    texts.select("digest", counter("body").alias("n_tokens"), F.lit(version).alias("tokenizer")).write.mode(
        "append"
    ).partitionBy("tokenizer").parquet(cache)

    stored = spark.read.schema(STORED).parquet(cache).where(F.col("tokenizer") == version)
    counts = contents.join(stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")), "digest")
    counted = join_shared(rows, counts.select("digest", "copies", "n_tokens"), ["digest"], "copies", rows.count())
    return counted.select("row.*", F.struct("n_bytes", "n_tokens").alias("tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens.

    ``tokenizer_dir`` holds the tokenizer file; the environment variable
    ``TOKENIZER_DIR`` names it by default. Name a ``cache`` folder to keep the counts
    for later runs; without one, the run starts with an empty cache of its own.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = count_tokens(docs, tokenizer, cache or fresh_dir(spark, "token-counts"))
    return counted.select("doc_id", "tokens.*", (F.col("tokens.n_tokens") > LIMIT).alias("over_limit"))
