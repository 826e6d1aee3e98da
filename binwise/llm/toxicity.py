"""Toxic passages as maximal segments of word log-odds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.llm.labels import held_out, training_labels
from binwise.llm.tables import keep, texts_of
from binwise.llm.words import PUNCTUATION, text_chunks, word_hashes
from binwise.session import ship_package

#: A word is known by itself or, if rare, by its first bytes: inflected forms share a stem.
STEMS = (None, 7, 6, 5, 4)
#: Least number of toxic training texts that hold a word or stem, and the least standard score of its
#: log-odds, for it to count, given so many toxic training texts or more.
LEAST_COUNT, LEAST_Z, ENOUGH_TEXTS = 5, 5.0, 100
#: Occurrences that the corpus-wide frequencies weigh as, against those in the labelled texts.
PRIOR_WORDS = 10_000.0
#: What every other word costs a segment.
GAP_COST = 0.25
#: A segment counts when a clean text of the same length holds one as good with at most this probability.
SIGNIFICANCE = 0.05
#: Share of the best segments of clean training texts that may come from wrong labels.
DOUBTFUL_SHARE = 0.05


def _forms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for stem in STEMS:
        yield word_hashes(data, offsets, PUNCTUATION, stem)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with label 1 and 0 that hold each word or stem; form null sums that over all words."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text")):
            forms, owner, totals = [], [], np.zeros(2, dtype=np.int64)
            for k, (hashes, first) in enumerate(_forms(data, offsets)):
                own = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first))
                order = np.lexsort((own, hashes))
                hashes, own = hashes[order], own[order]
                new = np.ones(len(own), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
                forms.append(hashes[new])
                owner.append(own[new])
                if not k:
                    totals += np.bincount(labels[own[new]], minlength=2)
            form, place = np.unique(np.concatenate(forms), return_inverse=True)
            ones = np.bincount(place, weights=labels[np.concatenate(owner)], minlength=len(form)).astype(np.int64)
            zeros = np.bincount(place, minlength=len(form)) - ones
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *form.view(np.int64).tolist()], pa.int64()), pa.array([totals[1], *ones.tolist()], pa.int64()),
                 pa.array([totals[0], *zeros.tolist()], pa.int64())], names=["form", "ones", "zeros"])


def least_evidence(toxic_texts: int) -> tuple[int, float]:
    """Least count and standard score of a word: both fall with the root of the number of texts, as a score does."""
    share = min(1.0, math.sqrt(toxic_texts / ENOUGH_TEXTS))
    return max(3, math.ceil(LEAST_COUNT * share)), LEAST_Z * share


def word_evidence(texts: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Log-odds of the words and stems that mark toxic texts.

    Counts in the labelled texts are smoothed by a Dirichlet prior in proportion
    to how often the whole corpus uses the word.
    """
    # training_labels bounds the labels, so they may be sent to every task.
    labelled = texts.join(F.broadcast(labels), "doc_id").select("label", "text")
    counts = keep(labelled.mapInArrow(_counted, "form long, ones long, zeros long").groupBy("form").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")), "word_counts")
    total = counts.where("form IS NULL").first()
    if not total or not total.ones or not total.zeros:
        return {}
    least_count, least_z = least_evidence(labelled.where("label = 1").count())
    marked = counts.where(F.col("form").isNotNull() & (F.col("ones") >= least_count)
                          & (F.col("ones") * total.zeros > 3.0 * F.col("zeros") * total.ones)).collect()
    table = np.sort(np.array([r.form for r in marked], dtype=np.int64).view(np.uint64))

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = np.zeros(len(table) + 1, dtype=np.int64), 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                for k, (hashes, _) in enumerate(_forms(data, offsets)):
                    words += 0 if k else len(hashes)
                    place = np.searchsorted(table, hashes)
                    hit = place[table[np.minimum(place, len(table) - 1)] == hashes] if len(table) else place[:0]
                    found += np.bincount(hit, minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array([None, *table.view(np.int64).tolist()], pa.int64()),
                                          pa.array([words, *found[:-1].tolist()], pa.int64())], names=["form", "n"])

    corpus = {r.form: r.n for r in texts.select("text").mapInArrow(used, "form long, n long").groupBy("form").agg(
        F.sum("n").alias("n")).collect()}
    evidence = {}
    for r in marked:
        prior = PRIOR_WORDS * max(corpus[r.form], 1) / max(corpus[None], 1)
        ones, zeros = r.ones + prior, r.zeros + prior
        odds = math.log(ones / (total.ones + PRIOR_WORDS - ones)) - math.log(zeros / (total.zeros + PRIOR_WORDS - zeros))
        if odds / math.sqrt(1 / ones + 1 / zeros) >= least_z:
            evidence[r.form] = odds
    return evidence


def maximal_segments(places: list[int], scores: list[float], gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, word after the last, score), in one pass.

    ``places`` are the words with a positive score; every other word costs
    ``gap_cost``.  No segment can be made to score more by growing or shrinking it.
    """
    stack: list[tuple[int, int, float, float]] = []  # first, end, total before it, total after it
    total, last = 0.0, 0
    for place, score in zip(places, scores):
        total -= gap_cost * (place - last)
        first, before = place, total
        total += score
        last = place + 1
        while True:
            k = len(stack) - 1
            passed = []
            while k >= 0 and stack[k][2] >= before:
                passed.append(stack[k])
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            first, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, last, before, total))
    return [(first, end, after - before) for first, end, before, after in stack]


def toxic_passages(texts: DataFrame, evidence: dict[int, float]) -> DataFrame:
    """doc_id, words, passages (first word, word after the last, score) of every text."""
    table = np.array(sorted(np.array(list(evidence), dtype=np.int64).view(np.uint64)), dtype=np.uint64)
    odds = np.array([evidence[int(f)] for f in table.view(np.int64)])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, passages = [], []
            for _, data, offsets in text_chunks(batch.column("text")):
                score = None
                for hashes, first in _forms(data, offsets):
                    score = np.zeros(len(hashes)) if score is None else score
                    if len(table):
                        place = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
                        # The longest known form of a word decides.
                        score = np.where((score == 0) & (table[place] == hashes), odds[place], score)
                words += np.diff(first).tolist()
                hits = np.flatnonzero(score)
                cuts = np.searchsorted(hits, first)
                for row in range(len(first) - 1):
                    own = hits[cuts[row]:cuts[row + 1]]
                    segments = maximal_segments((own - first[row]).tolist(), score[own].tolist()) if len(own) else []
                    passages.append([{"first": a, "end": b, "score": s} for a, b, s in segments])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(passages, kind)],
                                             names=["doc_id", "words", "passages"])

    return texts.mapInArrow(found, "doc_id long, words long, passages array<struct<first:bigint,end:bigint,score:double>>")


def chance_segments(clean: DataFrame) -> tuple[float, float]:
    """(log_rate, decay): n words of clean text hold about n * exp(log_rate - decay * s) segments that score s or more.

    ``clean`` (words, passages) are clean texts.  Scores beyond the least one fall off
    exponentially; those of doubtful texts only count as high.  One further
    segment with a decay of 1, that of exact log-odds, stands in where few are known.
    Nearly equal scores fall off so fast that only the logarithm of the rate can be held.
    """
    scores = clean.select(F.explode("passages.score").alias("s"))
    words = clean.agg(F.sum("words")).first()[0] or 1
    n, least, high = scores.agg(F.count("*"), F.min("s"), F.percentile("s", F.lit(1 - DOUBTFUL_SHARE))).first()
    if not n:
        return -math.log(words), 1.0
    below, excess = scores.agg(F.count_if(F.col("s") < high), F.sum(F.least("s", F.lit(high)) - least)).first()
    decay = (below + 1) / (excess + 1)
    return math.log((n + 1) / words) + decay * least, decay


def significant_passages(passages: DataFrame, log_rate: float, decay: float) -> DataFrame:
    """``passages`` without those that chance explains, and ``beyond``, how far the others exceed it in all."""
    by_chance = F.log(F.greatest("words", F.lit(1))) + log_rate
    most = math.log(-math.log1p(-SIGNIFICANCE))
    return passages.withColumn("passages", F.filter("passages", lambda p: by_chance - decay * p["score"] <= most)).withColumn(
        "beyond", F.aggregate("passages", F.lit(0.0), lambda a, p: a + decay * p["score"] - by_chance))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is more toxic), predicted, passages.

    Learns from ``labels`` (doc_id, toxic) outside the held-out fifth.  The best
    segment that chance brings about scores more the longer a text is, as extreme
    values do; only passages that are significant for the text's length count.
    What they score beyond chance is turned into a probability on the training
    texts.  An empty or null text has no passages.
    Without both kinds of labels every score is 0.  Rows without doc_id are left
    out; repeated rows each get a score.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs)
    training = keep(training_labels(labels, "toxic"), "toxic_labels")
    evidence = word_evidence(texts, training)
    passages = keep(toxic_passages(texts, evidence), "passages")
    if evidence:
        # Bounded by training_labels.
        labelled = passages.join(F.broadcast(training), "doc_id")
        chance = chance_segments(labelled.where("label = 0"))
        passages = significant_passages(passages, *chance)
        sample = significant_passages(labelled, *chance).select("beyond", "label").toPandas()
        slope, intercept = fit_logistic(sample["beyond"].to_numpy(), sample["label"].to_numpy())
        score = 1 / (1 + F.exp(-(F.col("beyond") * slope + intercept)))
    else:
        score = F.lit(0.0)
    return passages.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                           (score >= 0.5).cast("int").alias("predicted"), "passages")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (x, y), by Newton's method with a small penalty."""
    design, weight = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        gradient = design.T @ (y - p) - penalty * weight
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2), gradient)
        weight += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weight[0]), float(weight[1])
