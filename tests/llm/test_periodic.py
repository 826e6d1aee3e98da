"""Runs of repeated words against a plain search of every start and period."""

import random

import numpy as np
from pyspark.sql import functions as F

from binwise.llm import periodic
from binwise.llm.words import mix


def plain_runs(words):
    """Every longest stretch with smallest period q that holds q four times and six words."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            size = end - start + q
            shorter = any(all(words[x] == words[x + r] for x in range(start, start + size - r)) for r in range(1, q))
            if size >= max(6, 4 * q) and not shorter:
                runs.append((start, size, q))
            start = max(end, start + 1)
    return sorted(runs)


def test_runs_of_several_documents_at_once():
    rng = random.Random(2)
    for _ in range(300):
        docs = []
        for _ in range(5):
            doc = []
            for _ in range(rng.randint(0, 6)):
                unit = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 12))]
                doc += (unit * rng.choice([1, 4, 6]))[:rng.randint(1, 60)]
            docs.append(doc)
        first = np.cumsum([0] + [len(d) for d in docs])
        hashes = mix(np.array(sum(docs, []), dtype=np.uint64) + np.uint64(7))
        want = [(s + int(first[k]), size, q) for k, d in enumerate(docs) for s, size, q in plain_runs(d)]
        assert [tuple(r) for r in periodic.word_runs(hashes, first).tolist()] == want


def test_documents_keep_the_first_period_of_a_run(spark):
    rows = [(1, "say it\tagain again again again again again now"), (2, None), (3, ""), (3, "one two"), (None, "a A " * 4),
            (4, " ".join(["long"] + ["word", "after", "word2"] * 60000)), (5, "\x1c " * 6)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = periodic.periodic_runs(docs).select("*", periodic.strongest_run().alias("best")).collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, 9, [(2, 6, 1)], "say it again now"), (2, 0, [], ""), (3, 0, [], ""), (3, 2, [], "one two"),
        (None, 8, [(0, 8, 2)], "a A"), (4, 180001, [(1, 180000, 3)], "long word after word2"), (5, 6, [(0, 6, 1)], "\x1c")]
    assert tuple(got[5].best) == (1, 180000, 3) and got[1].best is None


def test_strongest_run_has_most_copies(spark):
    runs = "array(named_struct('start', 0L, 'length', 9L, 'period', 2L), named_struct('start', 5L, 'length', 5L, 'period', 1L), " \
           "named_struct('start', 7L, 'length', 10L, 'period', 2L))"
    assert tuple(spark.range(1).select(F.expr(runs).alias("runs")).select(periodic.strongest_run()).first()[0]) == (5, 5, 1)
