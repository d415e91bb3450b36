"""Token counts and id files against the tokenizers library on whole texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from indicalake.llm import queries
from indicalake.llm.id_files import EliasFano, WordEncoder, map_documents, write_id_files
from indicalake.llm.token_counts import count_tokens
from indicalake.session import new_workspace

# Made up for the tests: odd white space, contractions, special strings, empty and null texts.
TEXTS = ["It's a test, isn't it?  Two  spaces\n\n and\tthe rest \n", "", None, "   ", "x",
         "a   b   c　d\u0085\n e", "one<|endoftext|>two  <|endoftext|> three <|startoftext|>",
         "́ combining é ẛ̣", "''s 's's don''t 12345 你好 \U0001f600!!", "same", "same",
         "\x1c \x1f tail\x0b\x0c ", "word " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "clash") for i, t in enumerate(TEXTS)] + [(7, "again", None), (7, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_counts_equal_the_library(docs):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = sorted((str(r.doc_id), len((r.text or "").encode()),
                   len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for frequent in (1, 1000):  # nearly all joined, nearly all looked up
        got = count_tokens(docs, path, frequent=frequent).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert count_tokens(docs.limit(0), path).count() == 0


def test_id_files_round_trip(spark, docs):
    path = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    manifest = write_id_files(docs, new_workspace(spark, "test"), path, end_id=2, partitions=3)
    got = map_documents(manifest, lambda ids: ids.tolist(), "array<long>", docs_per_read=4).collect()
    got.sort(key=lambda r: r.start)
    keys = [r.doc_id for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and len(keys) == docs.count()
    start = 0
    for r in got:
        assert r.start == start and r.n_ids == len(r.result)
        start += r.n_ids
    want = sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [2])
                  for r in docs.collect())
    assert sorted((str(r.doc_id), list(r.result)) for r in got) == want
    empty = write_id_files(docs.limit(0), new_workspace(spark, "test"), path, end_id=2)
    assert map_documents(empty, len, "long").count() == 0


def test_new_words_are_encoded_together():
    library, calls = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder, texts = WordEncoder(Counted(), "<u2"), [*TEXTS, " ".join(f"wörd{i}'s" for i in range(1000)), "a\x1fb \x1f"]
    encoder.LIMIT = 300
    for _ in range(2):  # the second time some words are remembered
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u2").tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert len(calls) < 100


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 1000, 1000, 2**40], list(range(0, 9000, 3))])
def test_elias_fano_select(values):
    back = EliasFano.load(EliasFano.encode(np.array(values, np.uint64)).dump())
    assert back.select(np.arange(len(values))).tolist() == values


def test_queries_on_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, folder).collect()}
    byte_level = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    for r in queries.document_token_counts(spark, folder).collect():
        assert r.n_tokens == len(byte_level.encode(texts[r.doc_id]).ids)
    words = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    for r in queries.token_id_files(spark, folder).collect():
        ids = words.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
