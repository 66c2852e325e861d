"""Near copies, repeated passages, benchmark leaks and neighbours against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import Row

from dwell.llm.decontamination import find_leaks, myers_distance, without_leaks
from dwell.llm.nearest import nearest_neighbours
from dwell.llm.near_duplicates import near_duplicates
from dwell.llm.repeated_text import remove_repeats

DOCS = "doc_id long, text string, class_id string, content string"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def edited(rng, text, changes):
    words = text.split()
    for place in rng.sample(range(len(words)), changes):
        words[place] = prose(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with exact and near copies, shared passages, and odd rows."""
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(12)]
    near = [edited(rng, base[i % 3], 1 + i % 6) for i in range(40)]
    shared = [f"{prose(rng, 20)} {base[5][:200]} {prose(rng, 20)}" for _ in range(4)]
    odd = [None, "", "", "!!! ???", "one two", "one two", "é" * 60, "é" * 60, "word " * 3000, prose(rng, 9000)]
    return dict(enumerate(base + near + shared + base[:4] * 3 + odd))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in texts.items()], DOCS)


def test_near_copies_equal_brute_force(spark, texts):
    def grams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    linked = {i: {j for j in sets if j != i and sets[i] and sets[j]
                  and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in classes:
                classes[j] = i
                todo += linked[j]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (classes[i], len(linked[i])) for i in sets}


def test_near_copies_of_nothing_and_of_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d e f", "", ""), (3, "a b c d e f", "", "")], DOCS)).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in rows} == {(None, 3, 1), (3, 3, 1)}


def test_near_copies_of_rows_that_share_an_id(spark):
    rng = random.Random(12)
    base = [prose(rng, 150) for _ in range(5)]
    rows = [(1, t) for t in base[:3]] + [(2 + i, edited(rng, t, 1)) for i, t in enumerate(base[:3])]
    rows += [(None, base[3]), (None, edited(rng, base[3], 1)), (None, base[4]), (9, edited(rng, base[4], 1)), (1, None)]
    got = near_duplicates(spark.createDataFrame([(i, t, "clash", None) for i, t in rows], DOCS)).collect()
    want = [(1, 1, 1)] * 3 + [(i, 1, 1) for i in (2, 3, 4)] + [(None, None, 1)] * 2 + [(None, 9, 1), (9, 9, 1), (1, 1, 0)]
    assert sorted(map(str, got)) == sorted(str(Row(doc_id=i, class_id=c, n_links=n)) for i, c, n in want)


def test_repeats_equal_brute_force(spark, texts):
    got = {r.doc_id: r[1:5] for r in remove_repeats(frame(spark, texts)).collect()}
    first = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        keep = [True] * len(data)
        for j in range(len(data) - 49):
            if first.setdefault(data[j:j + 50], i) < i:
                keep[j:j + 50] = [False] * 50
        rest = bytes(b for b, k in zip(data, keep) if k)
        runs = sum(not k and (j == 0 or keep[j - 1]) for j, k in enumerate(keep))
        assert got[i] == (len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest()), i
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_myers_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(60):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 25))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            old, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        assert myers_distance(a, b) == min(row)


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(8)
    item = prose(rng, 50)
    changed = item.replace(item[40:43], "zz", 1).upper().replace(" ", ",\n", 5)
    docs = spark.createDataFrame([(1, f"{prose(rng, 90)} {item}. {prose(rng, 9)}", "", ""), (2, f"{prose(rng, 30)} {changed}", "", ""),
                                  (3, prose(rng, 300), "", ""), (4, None, "", ""), (5, "", "", ""), (6, item[:100], "", "")], DOCS)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in find_leaks(docs, bench).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 0 < found[2, 7]
    kept = without_leaks(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_a_benchmark_in_blocks_finds_the_same(spark):
    rng = random.Random(18)
    items = [prose(rng, 40) for _ in range(9)]
    docs = spark.createDataFrame([(i, f"{prose(rng, 9)} {t}", "", "") for i, t in enumerate(items)] + [(9, prose(rng, 60), "", "")], DOCS)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(docs, bench, block_chars=len(items[0]) * 3).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(9)} and len(found) == 9
    assert [r.doc_id for r in without_leaks(docs, bench, block_chars=len(items[0]) * 3).collect()] == [9]


def test_short_leaks_are_found_as_whole_words(spark):
    texts = ["Quiz: what is the capital of France? Paris", "what is the capital of Frances", "what is the capitol of France",
             "请问法国的首都是哪里呢", "rows of 3 cats", "rows of 33 cats", "33 rows, 3"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(1, "What is the capital of France?"), (2, "法国的首都是哪里？"), (3, "3"), (4, "?!")],
                                  "item_id long, text string")
    found = {tuple(r) for r in find_leaks(docs, bench).collect()}
    assert found == {(0, 1, 0, 29), (3, 2, 0, 8), (4, 3, 0, 1), (6, 3, 0, 1)}
    assert {r.doc_id for r in without_leaks(docs, bench).collect()} == {1, 2, 5}
    assert {r.doc_id for r in without_leaks(docs, bench, least_length=5).collect()} == {1, 2, 4, 5, 6}


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    values = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.6
    values[100:140] = values[100]
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(values)]
    odd = [(5000, None, ""), (5001, [0.0] * 16, ""), (5002, [float("nan")] * 16, ""), (5003, [None] * 16, "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    queries = vectors.where("vec_id % 20 = 0")
    found = {}
    for r in nearest_neighbours(vectors, queries, part_sample=300, cell_vectors=200, cell_queries=20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21))
        order = [ranks[i] for i in range(1, 21)]
        assert order == sorted(order, key=lambda x: (-x[1], x[0])) and q not in {v for v, _ in order}
        products = values @ values[q]
        products[q] = -np.inf
        hits += len({v for v, _ in order} & set(np.lexsort((np.arange(3000), -products))[:20]))
    assert len(found) == 150 and hits >= 0.9 * 20 * 150
    few = nearest_neighbours(vectors.where("vec_id < 4 OR vec_id >= 5000"), vectors.where("vec_id = 0"))
    assert few.count() == 3
    assert nearest_neighbours(vectors.where("vec_id >= 5000"), queries).count() == 0
