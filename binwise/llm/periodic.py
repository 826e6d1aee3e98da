"""Stretches of a text that repeat one sequence of words over and over.

A run is a longest stretch of words in which every word equals the one a period
before it, and which holds its smallest period at least COPIES times.  A run of
period q compared with itself q words later overlaps for three periods or more, so
every word sequence of up to twice the period that starts a run occurs again
exactly q words on.  Sequences of 2, 4, 8, ... words are therefore enough to seed
runs of all periods: only neighbouring occurrences within a document are paired,
and a word whose sequence occurs nowhere else is left out of all longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.llm.words import mix, text_chunks, word_hashes
from binwise.session import ship_package

#: A run holds its period this often, and at least so many words.
COPIES = 4
LEAST_WORDS = 6

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(sequence length, places, lags): places whose sequence next occurs ``lag`` words on in the same document.

    ``ends`` holds for each word where its document ends.  Lags are at least half
    the sequence length and below it.
    """
    size, sequences, places = 2, words, np.arange(len(words))
    while len(places):
        half = size // 2
        # The sequence of 2k words is that of k words and the one k words later.
        places = places[places + size <= ends[places]]
        longer = np.zeros_like(words)
        longer[places] = mix(sequences[places] * _ODD + sequences[places + half])
        sequences = longer
        keys = mix(sequences[places] ^ (ends[places].astype(np.uint64) * _ODD))
        order = np.argsort(keys, kind="stable")
        sorted_places, same = places[order], keys[order][1:] == keys[order][:-1]
        lags = np.diff(sorted_places)
        wanted = same & (lags >= half) & (lags < size)
        if wanted.any():
            yield size, sorted_places[:-1][wanted], lags[wanted]
        again = np.zeros(len(order), dtype=bool)
        again[1:] |= same
        again[:-1] |= same
        places = np.sort(sorted_places[again])
        size *= 2


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays of one length are equal."""
    done, step = 0, 64
    while done < len(a):
        differs = a[done:done + step] != b[done:done + step]
        if differs.any():
            return done + int(np.argmax(differs))
        done += step
        step *= 2
    return len(a)


def word_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs by start and period, in the places of ``words``.

    ``words`` holds the word hashes of several documents one after another and
    ``first`` the place of each document's first word.
    """
    counts = np.diff(first)
    begins, ends = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    runs = []
    for size, places, lags in _seeds(words, ends):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A seed that begins inside the words another one of its lag has matched adds nothing.
        fresh = np.ones(len(places), dtype=bool)
        fresh[1:] = (lags[1:] != lags[:-1]) | (places[1:] > places[:-1] + size)
        covered: dict[int, int] = {}
        for place, lag in zip(places[fresh].tolist(), lags[fresh].tolist()):
            if place < covered.get(lag, 0):
                continue
            begin, end = int(begins[place]), int(ends[place])
            right = place + _first_difference(words[place:end - lag], words[place + lag:end])
            left = place - _first_difference(words[begin:place][::-1], words[begin + lag:place + lag][::-1])
            covered[lag] = right
            if right - left + lag >= max(LEAST_WORDS, COPIES * lag):
                runs.append((left, right - left + lag, lag))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text, of each run only the first period, joined by one space."""
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
    return b" ".join(words)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, runs, collapsed.

    ``runs`` is an array of (start, length, period), counted in words from 0 and
    sorted by start and period; ``collapsed`` is the text with only the first
    period of each run, its words joined by one space.  Words are what white space
    separates and are compared as they are.  A null text is empty; an empty one has
    no runs and an empty ``collapsed``.  Every row is treated on its own, so
    repeated rows and rows without doc_id stay.
    """
    ship_package(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, data, offsets in text_chunks(texts):
                words, first = word_hashes(data, offsets, lower=False)
                runs = word_runs(words, first)
                own = np.searchsorted(runs[:, 0], first)
                text, n = data.tobytes(), len(offsets) - 1
                collapsed = []
                for k in range(n):
                    mine = runs[own[k]:own[k + 1]]
                    mine[:, 0] -= first[k]
                    collapsed.append(_collapsed(text[offsets[k]:offsets[k + 1]], mine))
                fields = [pa.array(runs[:, c]) for c in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type))),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        found, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
               "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def strongest_run(runs: str = "runs"):
    """The run with the most copies of its period, partial ones counted; ties go to the first, then the shorter period."""
    def better(a, b):
        # Compares length / period without rounding.
        left = a["length"].cast("decimal(19,0)") * b["period"]
        right = b["length"].cast("decimal(19,0)") * a["period"]
        return F.when(left > right, a).otherwise(b)

    return F.aggregate(F.col(runs), F.get(F.col(runs), F.lit(0)), lambda best, run: better(run, best))
