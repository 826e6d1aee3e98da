"""Document quality from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.llm.labels import held_out, training_labels
from binwise.llm.tables import keep, texts_of
from binwise.llm.words import text_chunks, word_hashes
from binwise.session import ship_package

#: Documents below this score are junk.
LEAST_SCORE = 0.3
TREES, DEPTH, LASSO = 10, 3, 0.002

#: What is measured on a text; shares are of its bytes or words.
STATISTICS = ["words", "word_length", "symbols", "capitals", "digits", "spaces", "line_ends", "repeated_next",
              "distinct_words", "distinct_pairs"]

_CLASSES = {"symbols": b"!#$%&*+/<=>@[]^_{|}~\\", "capitals": bytes(range(65, 91)), "digits": b"0123456789",
            "spaces": b" \t", "line_ends": b"\n\r"}


def _distinct(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """Number of distinct values in each row."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=rows)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    masks = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}
    for batch in batches:
        parts = [np.zeros((0, len(STATISTICS)))]
        for _, data, offsets in text_chunks(batch.column("text")):
            size = np.maximum(np.diff(offsets), 1)
            hashes, first = word_hashes(data, offsets)
            rows, words = len(size), np.diff(first)
            owner = np.repeat(np.arange(rows), words)
            own = {"words": words, "word_length": np.diff(offsets) / np.maximum(words, 1)}
            for name, mask in masks.items():
                sums = np.concatenate([[0], np.cumsum(mask[data])])
                own[name] = np.diff(sums[offsets]) / size
            same = owner[1:] == owner[:-1]
            pairs = np.maximum(words - 1, 1)
            own["repeated_next"] = np.bincount(owner[1:][same & (hashes[1:] == hashes[:-1])], minlength=rows) / pairs
            own["distinct_words"] = _distinct(hashes, owner, rows) / np.maximum(words, 1)
            both = (hashes[1:] * np.uint64(3) + hashes[:-1])[same]
            own["distinct_pairs"] = _distinct(both, owner[1:][same], rows) / pairs
            parts.append(np.stack([own[name] for name in STATISTICS], axis=1))
        table = np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, table.T.copy())], names=["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every text; an empty text has zeros."""
    ship_package(docs.sparkSession)
    return texts_of(docs).mapInArrow(_measured, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_rules(node, path: tuple = ()) -> Iterator[tuple]:
    """Every path below a tree's root, as a tuple of (statistic, above, threshold)."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from tree_rules(node.leftChild(), (*path, (name, False, threshold)))
        yield from tree_rules(node.rightChild(), (*path, (name, True, threshold)))


def rule_column(rule: tuple) -> Column:
    """1 where all conditions of a rule hold, else 0."""
    holds = F.lit(True)
    for name, above, threshold in rule:
        holds &= (F.col(name) > threshold) if above else (F.col(name) <= threshold)
    return holds.cast("double")


def fit_rules(sample: DataFrame) -> Column:
    """A score column fitted on ``sample`` (STATISTICS and label).

    Shallow trees propose rules; a logistic regression with an L1 penalty keeps
    the few that matter.  With labels of one kind only the score is their value,
    without labels it is 0.5.
    """
    kinds = sorted(r.label for r in sample.select("label").distinct().collect())
    if len(kinds) < 2:
        return F.lit(float(kinds[0]) if kinds else 0.5)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=3, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))})
    held = sample.select("label", *[rule_column(rule).alias(f"rule{k}") for k, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=50).fit(held)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray()):
        if weight:
            total += rule_column(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better), predicted.

    Learns from ``labels`` (doc_id, quality) outside the held-out fifth.  Every
    document gets a score from its whole text, an empty or null one too.  Rows
    without doc_id are left out; repeated rows each get a score.
    """
    statistics = keep(text_statistics(docs), "statistics")
    sample = keep(statistics.dropDuplicates(["doc_id"]).join(training_labels(labels, "quality"), "doc_id"), "quality_sample")
    scored = statistics.select("doc_id", held_out().alias("held_out"), fit_rules(sample).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def drop_junk(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose quality score is high enough, with all their columns."""
    good = score_quality(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(*docs.columns)
