"""Packing: every token id comes back from exactly one piece."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from homeledger.llm.packing import pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_and_padding(spark, sf001):
    """Stored documents and odd texts made up for the test."""
    odd = [None, "", " ", "a  b \n\n c\t d  e", "x\x1c y\x1f\x1f z", "it's  they'll <|endoftext|> ok ", "word " * 300_000, "é" * 5000, "\n \n", "x<|endoftext|>y, <|endoftext|>"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**12 + i, t) for i, t in enumerate(odd)], docs.schema)).coalesce(3)
    pieces = pack_documents(docs, FILE, with_ids=True).collect()
    plain = Tokenizer.from_file(FILE)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.token_ids, dtype="<u4").tobytes())
    for row in docs.collect():
        expected = plain.encode(row.text or "", add_special_tokens=False).ids + [0]
        own = sorted(by_doc.pop(row.doc_id), key=lambda p: p.start)
        assert [i for p in own for i in p.token_ids] == expected
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own[:-1]]))
        assert {p.doc_tokens for p in own} == {len(expected)}
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0] + [p.length for p in own[:-1]]))
        assert sum(p.length for p in own) <= 1024
    assert sum(p.length for p in pieces) > 0.99 * 1024 * len(by_sequence)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 5), (1, "a b", 6), (1, "a b", 6)], "doc_id long, text string, offset int")
    assert sorted((p.doc_id or 0, p.length) for p in pack_documents(docs.coalesce(1), FILE).collect()) == [(0, 3), (1, 3), (1, 3)]
    assert pack_documents(docs.limit(0), FILE).count() == 0
