"""Phrases and their counts against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from binwise.llm import bitfield, phrases

DOCS = "doc_id long, lang string, text string, phrase string, n long"


def plain_collocations(rows, top, least):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts.update((lang, *own[i:i + size]) for i in range(len(own) - size + 1))
    out = {}
    for key, a in counts.items():
        lang, *own = key
        if len(own) < 2 or a < least:
            continue
        held = any(len(k) > len(key) and k[0] == lang and n >= least and 100 * n >= 80 * a and any(
            k[i:i + len(own)] == key[1:] for i in range(1, len(k) - len(own) + 1)) for k, n in counts.items())
        if not held:
            cuts = [(2000000 * a // (counts[(lang, *own[:k])] + counts[(lang, *own[k:])]), k) for k in range(1, len(own))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(own).encode(), counts[(lang, *own[:k])], counts[(lang, *own[k:])]))
    return sorted((lang, rank, text.decode(), -a, left, right, words[lang], -score) for lang, found in out.items()
                  for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: random words with a few fixed phrases, odd separators and one repeated text."""
    rng = random.Random(5)
    words = ["the", "of", "Éa", "new", "york", "big", "x\x1cy", "z z", "q"] + [f"w{k}" for k in range(30)]
    fixed = ["New York city hall", "by the way", "the big the big"]
    out = [(None, None), ("en", ""), ("en", " .,; "), ("", "a b " * 10)]
    for k in range(300):
        text = []
        for _ in range(rng.randint(0, 25)):
            text.append(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words))
            text.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r"]))
        out.append((rng.choice(["en", "en", "fr", None]), "".join(text)))
    return out + [("de", "one text that comes back again and again")] * 20


@pytest.mark.parametrize("share", [3, 1000])
def test_collocations_equal_a_plain_count(spark, monkeypatch, rows, share):
    """With a useful sample and with one that proposes nothing, so that every phrase is found by expansion."""
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    docs = spark.createDataFrame([(k, *r, "x", 0) for k, r in enumerate(rows)], DOCS)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=40, least=6).collect())
    assert got == plain_collocations(rows, 40, 6)
    assert {r[0] for r in got} >= {"en", "fr", "und", "de", ""}


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_scores_of_huge_counts_are_exact(spark):
    a = 9_000_000_000_000_000
    row = spark.createDataFrame([(a, a + 1, a + 2)], "a long, l long, r long").select(phrases.cut_score("a", "l", "r")).first()
    assert row[0] == 2000000 * a // (2 * a + 3)


def test_parts_are_looked_up_without_a_broadcast(spark, capsys):
    rows = spark.createDataFrame([(1, 2), (1, 3)], "head long, tail long")
    parts = spark.createDataFrame([(1, "a"), (4, "b")], "phrase long, word string")
    found = phrases._look_up(rows, "head", "tail", parts, "word")
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, found.select("head", "tail", "word").collect())) == [(1, 2, "a"), (1, 3, "a")]


def test_bit_field_holds_what_was_put_in(spark):
    values = np.random.default_rng(1).integers(-2**63, 2**63, 500)
    field = bitfield.bit_field(spark.createDataFrame([(int(v),) for v in values], "v long"), "v")
    assert bitfield.in_field(field, values.view(np.uint64)).all()
    assert np.unpackbits(field).sum() == len({v >> (64 - bitfield.FIELD_BITS) for v in values.tolist()})
