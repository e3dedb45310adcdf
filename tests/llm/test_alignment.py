"""Token alignment against a walk over both rows of tokens, one step at a time."""

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from homeledger.llm import alignment
from homeledger.llm.byte_tokens import byte_letters

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Texts made up for the test.
ODD = [None, "", " ", "  ", "\n", "\n\n a", "a \n", "a  ", "x\ty\r\n z\r", "\r", " a  b", "　 x", "<|endoftext|> <s> <0x0A>", "▁ a▁b",
       "日本語 テスト", "a\x00b", "\x1c \x1d a\x85b c", "it's they'll  9 99", "ＡＢ ﬁ", "🙂 🙂🙂 a", "x" * 3000, "a b " * 2000]


def walk(rows):
    """Expected rows: the two tokenizers run over whole texts, and their tokens compared one by one."""
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters, names = byte_letters(), {i: t for t, i in json.load(open(BYTES))["model"]["vocab"].items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for doc, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        parts_a, parts_b = [bytes(letters[c] for c in names[i]) for i in a], [piece(i) for i in b]
        links, groups = [], []
        if text and b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            i = j = lo_a = lo_b = 0
            end_a, end_b = len(parts_a[0]), len(parts_b[0])
            while True:
                links.append((a[i], b[j]))
                step_a, step_b = end_a <= end_b, end_b <= end_a
                i, j = i + step_a, j + step_b
                if step_a and step_b:
                    groups.append(",".join(map(str, a[lo_a:i])) + "|" + ",".join(map(str, b[lo_b:j])))
                    lo_a, lo_b = i, j
                    if i == len(a):
                        break
                end_a, end_b = end_a + step_a * len(parts_a[i]), end_b + step_b * len(parts_b[j])
        counts.update(links)
        found.append((doc, len(a) * bool(links), len(b) * bool(links), groups, links))
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return Counter(
        (doc, n_a, n_b, len(groups), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
        for doc, n_a, n_b, groups, links in found
    )


@pytest.mark.parametrize("sent,remembered", [(1_000_000, 200_000), (500, 3)])
def test_equals_a_walk(spark, sf0001, monkeypatch, sent, remembered):
    """Also when most pairs are too rare to be sent to every task and next to no chunk is remembered."""
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    monkeypatch.setattr(alignment, "REMEMBERED", remembered)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = [(10**9 + i, t) for i, t in enumerate(ODD)] + [(None, "a b"), (10**9, "a b"), (10**9, "a b")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    assert Counter(map(tuple, alignment.align_tokens(docs, BYTES, PIECES).collect())) == walk([tuple(r) for r in docs.collect()])


def test_pieces_of_a_merge_give_the_same_overlaps():
    random = np.random.default_rng(5)
    for _ in range(50):
        a, b = (np.unique(np.append(random.integers(1, 200, random.integers(1, 150)), 200)) for _ in range(2))
        whole, pieces = ([np.concatenate(x) for x in zip(*alignment.overlaps(a, b, steps))] for steps in (1000, 7))
        assert all((x == y).all() for x, y in zip(whole, pieces))
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
        assert list(zip(whole[0].tolist(), whole[1].tolist())) == expected


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, n_a int, pair string")
    assert alignment.align_tokens(docs, BYTES, PIECES).first().n_a == 2
    assert alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0
