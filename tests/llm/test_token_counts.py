"""Token counts against the tokenizer libraries themselves."""

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from txnwatch.llm.token_counts import count_tokens, document_token_counts

# Made-up texts with what could upset a cut at white space.
TEXTS = [
    None, "", " ", "  \n ", "a", " a", "a ", "a  b", "a \n b", "a\n\nb  ", "tab\tand\rreturn", "it's  'quoted' 's",
    "a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "no break 　 wide", "\x1c a \x85 b", "\x00", "naïve ﬁ ▁ a▁b",
    "éé 日本語 テスト 🙂 🙂🙂", "x" * 3000, "word " * 5000, "a", "a",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i if i % 7 else None, text, i, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest bigint, row string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_as_the_library_does(texts, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    else:
        expected = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in TEXTS])]
    counted = count_tokens(texts, path, f"{scratch}/cache")
    assert counted.columns == ["doc_id", "digest", "row", "tokens"]
    found = {row.digest: row for row in counted.collect()}
    assert [found[i].tokens.n_tokens for i in range(len(TEXTS))] == expected
    assert [found[i].tokens.n_bytes for i in range(len(TEXTS))] == [len((text or "").encode()) for text in TEXTS]


def test_known_texts_are_not_encoded_again(spark, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = count_tokens(texts, path, f"{scratch}/cache").select("digest", "tokens").collect()
    stored = spark.read.parquet(f"{scratch}/cache")
    assert stored.count() == len({text or "" for text in TEXTS})
    assert sorted(count_tokens(texts, path, f"{scratch}/cache").select("digest", "tokens").collect()) == sorted(first)
    assert spark.read.parquet(f"{scratch}/cache").count() == stored.count()
    more = spark.createDataFrame([(1, "new"), (2, "a")], "doc_id bigint, text string")
    count_tokens(more, path, f"{scratch}/cache").collect()
    assert spark.read.parquet(f"{scratch}/cache").count() == stored.count() + 1
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    count_tokens(more, other, f"{scratch}/cache").collect()
    assert spark.read.parquet(f"{scratch}/cache").count() == stored.count() + 3


def test_no_documents(spark, scratch):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(empty, path, f"{scratch}/cache").count() == 0


def test_documents_of_the_odd_tables(spark, odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in document_token_counts(spark, odd).collect():
        n = len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(texts[row.doc_id].encode()), n > 1024)
