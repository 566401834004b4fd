"""Encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricelake.llm import bpe
from pricelake.llm.bpe import Encoder, MergeList, WordEncoder, decode, encode, encode_and_decode, tokenized_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    return [
        "", " ", "  a  b ", "a\n\n b", "don't x y\x1c z\x85q", "a" * 1000, "ab" * 700, " " * 300, "=*" * 200,
        "x<|endoftext|>y <|endoftext|> ", "\t a\tb \r\n", "\x00\x01 \x1f", "½ ² ١٢", "ééé" * 100,
        "".join(rng.choice("abcde") for _ in range(3000)),
        "".join(chr(rng.randrange(1, 0xD7FF)) for _ in range(3000)),
    ]


def test_equals_the_library(spark, path):
    library = Tokenizer.from_file(path)
    rows = [(i, text) for i, text in enumerate(odd_texts())] + [(99, None)]
    df = decode(encode(spark.createDataFrame(rows, "id int, text string"), path), path)
    for row in df.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.input_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_one_pass_equals_two(spark, path):
    df = spark.createDataFrame([*enumerate(odd_texts()), (99, None)], "id int, text string")
    one, two = encode_and_decode(df, path), decode(encode(df, path), path)
    assert one.schema == two.schema
    assert sorted(one.collect(), key=lambda r: r.id) == sorted(two.collect(), key=lambda r: r.id)


def test_a_task_keeps_one_python_worker(spark, small, capsys):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for done in (corpus_pipeline.tokens(spark, docs, small), tokenized_documents(spark, small)):
        done.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1  # each such step has a worker of its own


def test_memory_does_not_grow_with_a_word(path):
    merges = MergeList(open(path, encoding="utf-8").read())
    rng = random.Random(7)
    word = "".join(rng.choice("etaoinshr") for _ in range(40_000))
    coder, ids, most = WordEncoder(merges), [], 0
    for i in range(0, len(word), 1000):
        ids += coder.feed(word[i : i + 1000].encode())
        most = max(most, len(coder.held))
    ids += coder.finish()
    assert ids == Encoder(merges).encode(word).tolist()
    assert most < 3 * merges.lookahead


def test_long_texts_in_stretches(path, monkeypatch):
    library, coder = Tokenizer.from_file(path), Encoder(MergeList(open(path, encoding="utf-8").read()))
    text = "".join(odd_texts() * 3)
    whole = library.encode(text * 40, add_special_tokens=False).ids
    assert coder.encode(text * 40).tolist() == whole
    for stretch in (1, 7, 50):
        monkeypatch.setattr(bpe, "STRETCH", stretch)
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_equal_the_library(spark, odd, path):
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in tokenized_documents(spark, odd).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_round_trip_of_documents(spark, small):
    rows = tokenized_documents(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id", "sha2(text, 256) AS digest")
    assert rows.join(docs, "doc_id").filter("decoded_sha256 = digest").count() == docs.count()
