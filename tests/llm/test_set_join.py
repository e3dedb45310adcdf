"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from homeledger.llm.set_join import jaccard_groups


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def _expected(rows, size, percent):
    sets = [(i, _shingles(t, size)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(x), find(i)) for i, x in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    """Made-up families of near copies, some larger than the number of leading classes."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(4000)]
    rows = []
    for family, members in enumerate([1, 2, 5, 60, 90, 1, 3, 40]):
        base = rng.choices(words, k=rng.choice([3, 30, 80, 150]))
        for _ in range(members):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1009 + 10 * family, " ".join(text).title() if rng.random() < 0.2 else " ".join(text)))
    rows = list({i: (i, t) for i, t in rows}.values())
    passage = " ".join(rng.choices(words, k=60))
    rows += [(5000 + i, passage + " " + " ".join(rng.choices(words, k=12 + i % 9))) for i in range(40)]
    rows += [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "one"), (9005, "ONE"), (9006, "one two"), (9007, "x " * 5000)]
    out = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == _expected(rows, size, percent)


def test_odd_rows(spark):
    rows = [(None, "a b c d e", 1), (3, "a b c d e", 2), (3, "a b c d e", 2), (2, "A b c d e", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    out = sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect())
    assert out == [(0, 2, None), (2, 2, 2), (3, 2, 2), (3, 2, 2)]
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_row_without_id_ahead_of_near_copies(spark):
    text = [f"w{i}" for i in range(80)]
    changed = " ".join([*text[:-1], "other"])
    rows = [(None, " ".join(text)), (1, " ".join(text)), (2, changed)]
    out = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in out} == {None: None, 1: 1, 2: 1}
