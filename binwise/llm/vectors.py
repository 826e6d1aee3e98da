"""Near-duplicate embeddings, joined on low-dimensional blocks of rotated vectors.

Two unit vectors with a high cosine are close, so in at least one of several
blocks of coordinates their squared distance is at most that block's share of
the whole budget.  Vectors meet in the grid cells of each block; pairs within the
share are then compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.llm.components import connected_components
from binwise.llm.tables import keep
from binwise.session import ship_package

#: Coordinates of a block, and how many of them the grid divides.
BLOCK_SIZE, GRID = 8, 2
#: Width of a grid cell in radii of a block's budget.
CELL_RADII = 4
#: Vectors compared in one tile; a fuller cell is dealt out as pairs of tiles.
TILE = 8192
#: Vectors of a tile whose distances to all others are held at once.
STRIP = 256
#: Pairs compared in full at once.
PAIRS_AT_ONCE = 20_000

_rotations: dict[int, np.ndarray] = {}


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors turned by a fixed random rotation, which spreads them over all coordinates."""
    d = vectors.shape[1]
    if d not in _rotations:
        _rotations[d] = np.linalg.qr(np.random.default_rng(d).normal(size=(d, d)))[0]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ _rotations[d]


def _blocks(d: int, budget: float) -> list[tuple[slice, float]]:
    """Coordinates and squared-distance share of every block."""
    return [(slice(a, min(a + BLOCK_SIZE, d)), budget * min(BLOCK_SIZE, d - a) / d) for a in range(0, d, BLOCK_SIZE)]


def _compare(ids: np.ndarray, copies: np.ndarray, home: np.ndarray, tile: np.ndarray, vectors: np.ndarray,
             block: int, least: float, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs (places) of one cell that no earlier block has found."""
    points = rotated(vectors)
    blocks = _blocks(vectors.shape[1], budget)
    own, share = blocks[block]
    x = points[:, own]
    length, found = (x * x).sum(1), []
    for k in range(0, len(x), STRIP):
        rows = slice(k, k + STRIP)
        near = length[rows, None] + length[None, :] - 2 * x[rows] @ x.T <= share + 1e-6
        near &= home[rows, None] & (ids[rows, None] < ids[None, :])
        if tile.min() != tile.max():
            near &= tile[rows, None] != tile[None, :]
        a, b = np.nonzero(near)
        found.append((a + k, b))
    first, second = (np.concatenate(part) for part in zip(*found))
    norms = np.linalg.norm(vectors, axis=1)
    for k in range(0, len(first), PAIRS_AT_ONCE):
        a, b = first[k:k + PAIRS_AT_ONCE], second[k:k + PAIRS_AT_ONCE]
        square = (points[a] - points[b]) ** 2
        within = np.stack([square[:, part].sum(1) <= part_share for part, part_share in blocks], axis=1)
        cosine = (vectors[a] * vectors[b]).sum(1) / (norms[a] * norms[b])
        linked = within.any(1) & (within.argmax(1) == block) & (cosine >= least)
        yield a[linked], b[linked]


def similar_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``least``.  n_links counts the other vectors linked
    directly; component_id is the smallest vec_id reachable over links, and that
    vector is kept.  Vectors that are null, empty or zero, or hold null or
    non-finite components, and those without a label, link with nothing, and so do
    vectors of different length.  Equal vectors are compared once.  Rows without
    vec_id are left out; repeated rows count as vectors of their own.
    """
    ship_package(embeddings.sparkSession)
    budget = 2 - 2 * least + 1e-9
    rows = embeddings.where(F.col("vec_id").isNotNull()).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(F.col("label").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = keep(rows.withColumn("v", F.when(usable, F.col("v"))), "vectors")
    classes = keep(rows.where("v IS NOT NULL").groupBy("label", "v").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector_classes")

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            columns = [batch.column(c).to_pylist() for c in ("label", "first_id", "copies", "v")]
            for label, first_id, copies, v in zip(*columns):
                point = rotated(np.array([v]))[0]
                for k, (part, share) in enumerate(_blocks(len(v), budget)):
                    x, radius = point[part][:GRID], share ** 0.5 + 1e-6
                    low, at, high = (np.floor(y / (CELL_RADII * radius)).astype(int).tolist() for y in (x - radius, x, x + radius))
                    for cell in itertools.product(*(range(a, b + 1) for a, b in zip(low, high))):
                        out.append((f"{label}/{len(v)}/{k}/{cell}", k, list(cell) == at, first_id, copies, v))
            for k in range(0, len(out), 5000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[k:k + 5000]), _CELL.types)], schema=_CELL)

    cells = keep(classes.repartition(F.col("first_id")).mapInArrow(
        celled, "cell string, block int, home boolean, first_id long, copies long, v array<double>"), "cells")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = cells.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int")).select(
        "*", F.explode(F.expr("sequence(0, tiles - 1)")).alias("other")).withColumn(
        "tile", F.least("own", "other").cast("long") * (1 << 31) + F.greatest("own", "other"))
    tiled = tiled.select("cell", "tile", "own", "block", "home", "first_id", "copies", "v").repartition(
        "cell", "tile").sortWithinPartitions("cell", "tile")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(vector, vector, 0) for links that join a tile's components, (vector, null, n) for its number of links."""
        for group in _groups(batches):
            ids, copies, home, own = (np.array(group[c]) for c in ("first_id", "copies", "home", "own"))
            links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            joined = []
            for a, b in _compare(ids, copies, home, own, np.array(group["v"]), group["block"][0], least, budget):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                for x, y in zip(a.tolist(), b.tolist()):
                    while root[x] != x:
                        x = root[x]
                    while root[y] != y:
                        y = root[y]
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        joined.append((int(ids[x]), int(ids[y]), 0))
            joined += [(int(ids[k]), None, int(links[k])) for k in np.flatnonzero(links)]
            if joined:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*joined)], names=["a", "b", "n"])

    found = keep(tiled.mapInArrow(compared, "a long, b long, n long"), "vector_links")
    counts = found.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("n"))
    joined = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    named = classes.join(counts, F.col("first_id") == F.col("a"), "left").join(joined, F.col("first_id") == F.col("node"), "left")
    named = named.select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(named, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


_CELL = pa.schema([("cell", pa.string()), ("block", pa.int32()), ("home", pa.bool_()), ("first_id", pa.int64()),
                   ("copies", pa.int64()), ("v", pa.list_(pa.float64()))])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Columns of each (cell, tile), whose rows arrive one after the other."""
    key, group = None, {}
    for batch in batches:
        columns = {c: batch.column(c).to_pylist() for c in batch.schema.names if c != "v"}
        v = batch.column("v")
        numbers, ends = v.flatten().to_numpy(), np.cumsum(v.value_lengths().to_numpy())
        columns["v"] = np.split(numbers, ends[:-1]) if len(ends) else []
        keys = list(zip(columns["cell"], columns["tile"]))
        start = 0
        for k in range(1, len(keys) + 1):
            if k == len(keys) or keys[k] != keys[start]:
                if keys[start] != key:
                    if key is not None:
                        yield group
                    key, group = keys[start], {c: [] for c in columns}
                for c, values in columns.items():
                    group[c] += values[start:k]
                start = k
    if key is not None:
        yield group
