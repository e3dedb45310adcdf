"""Line runs against a search over all pairs of runs."""

import random

from homeledger.llm.line_runs import remove_repeated_runs, suffix_ranks


def _expected(docs, least):
    """Lines to delete: those in a run that occurs earlier, in order of document and line."""
    split = {i: [(n, x) for n, x in enumerate((t or "").split("\n")) if x.split()] for i, t in docs}
    seen, gone = set(), {}
    for i in sorted(split):
        lines = split[i]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(x for _, x in lines[a : b + 1])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        gone.setdefault(i, set()).update(range(lines[a][0], lines[b][0] + 1))
                    seen.add(run)
    return {i: t if i not in gone else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in docs}


def test_equals_search_over_all_runs(spark):
    """Made-up documents over few lines, so that runs repeat within and across them."""
    rng = random.Random(3)
    lines = [" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("abcdefgh", (1, 2, 3, 4, 5, 2, 7, 12))] + ["", " "]
    docs = [(i * 13 % 97, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for i in range(60)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (203, "z " * 40 + "\n" + "z " * 40)]
    out = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), min_words=10).collect()
    assert {r.doc_id: r.text for r in out} == _expected(docs, 10)


def test_keeps_columns_and_odd_rows(spark):
    long = "w " * 60
    rows = [(None, long, "x"), (1, long + "\nend", "y"), (2, "start\n" + long, "z"), (2, "start\n" + long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_runs string")
    out = remove_repeated_runs(docs)
    assert out.columns == ["doc_id", "text", "removed_runs"]
    assert sorted((r.doc_id or 0, r.text, len(r.removed_runs)) for r in out.collect()) == [
        (0, long, 0), (1, long + "\nend", 0), (2, "start", 1), (2, "start", 1)]
    assert remove_repeated_runs(docs.limit(0)).count() == 0


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    long = "w " * 60
    rows = [(1, long), (2, long + "\nend"), (2, "unique first line\nunique second line")]
    out = remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [(1, long), (2, "end"), (2, "unique first line\nunique second line")]


def test_ranks_follow_the_sorted_suffixes(spark):
    """Ranks over 1, 2, 4 and 8 lines against a sorted list of made-up suffixes; those without an equal have no rank."""
    rng = random.Random(5)
    docs = {i: [rng.choice("abc") for _ in range(rng.randrange(14))] for i in range(30)}
    docs[40] = docs[41] = list("abcabcabcabc")
    rows = [(i, i * 7, at, line.encode()) for i, lines in docs.items() for at, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "doc long, version long, at int, line binary").repartition(4)
    found = {}
    for r in suffix_ranks(table, 8).collect():
        found.setdefault(r.level, {})[r.doc, r.at] = r.rank
    assert sorted(found) == [0, 1, 2, 3]
    for level, ranks in found.items():
        size = 1 << level
        starts = {(i, at): tuple(lines[at : at + size]) for i, lines in docs.items() for at in range(len(lines) - size + 1)}
        texts = list(starts.values())
        equal = {k: v for k, v in starts.items() if texts.count(v) > 1}
        assert ranks.keys() == equal.keys()
        order = sorted({(equal[k], rank) for k, rank in ranks.items()})
        assert len(order) == len(set(equal.values())) and [rank for _, rank in order] == sorted({rank for _, rank in order})


def test_runs_of_a_long_document_and_its_copies(spark):
    """Made-up lines of one word each, so that a run needs as many lines as words."""
    lines = [f"l{n}" for n in range(3_000)]
    rows = [(1, "\n".join(lines)), (2, "new\n" + "\n".join(lines[100:2_900]) + "\nend"), (3, "\n".join(lines[:49]))]
    out = {r.doc_id: r for r in remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (out[1].text, out[2].text, out[3].text) == (rows[0][1], "new\nend", rows[2][1])
    assert [tuple(x) for x in out[2].removed_runs] == [(1, 2_800)]
