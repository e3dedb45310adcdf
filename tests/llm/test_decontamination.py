"""Benchmark passages: exact and slightly changed copies are found, other texts are not."""

import random

from homeledger.llm.decontamination import find_benchmark_passages


def test_finds_planted_passages(spark):
    """Made-up items, put into made-up documents whole, with a changed word, and by half."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([12, 40, 60])))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "too short"), (93, items[3][1]), (None, "a b c d e f")]
    docs, expected = [], set()
    for d in range(120):
        text = rng.choices(words, k=rng.randrange(0, 90))
        if d % 3:
            i = rng.randrange(30)
            passage = items[i][1].upper().split()
            if d % 3 == 2:
                passage = passage[: len(passage) // 2]
            elif len(passage) == 60:
                passage[59] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
            if d % 3 == 1:
                expected |= {(d, i, at)} | ({(d, 93, at)} if i == 3 else set())
        docs.append((d, " \n".join(text), 1))
    docs += [(900, None, 1), (901, "", 1), (902, "x " * 60_000, 1), (None, items[0][1], 1), docs[1], docs[1]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = find_benchmark_passages(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in out} == expected and len(out) == len(expected)
    assert find_benchmark_passages(frame.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(frame, benchmark.limit(0)).count() == 0


def test_finds_passages_at_the_least_similarity(spark):
    """Made-up items of 45 shingles with one word changed in the middle: 40 of 50 shingles are shared."""
    rng = random.Random(5)
    items = [(i, [f"w{rng.randrange(10**6)}" for _ in range(49)]) for i in range(600)]
    docs = [(i, " ".join([*w[:24], "changed", *w[25:]])) for i, w in items]
    out = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in out} == {(i, i, 0.8) for i, _ in items}
