"""Documents that share most of their word shingles, found through parity sketches.

Every shingle of a document is XORed into one word of its sketch.  A differing
shingle changes at most one word, so the number of differing words is at most
the symmetric difference of two sets, and similar documents must agree on the
rest.  Documents of a size band are joined on single sketch words; whoever meets
there is compared exactly on whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwise.llm.components import connected_components
from binwise.llm.tables import keep, texts_of
from binwise.llm.words import mix, shingle_sets
from binwise.session import ship_package

#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Sets up to this size keep every shingle in a word of its own; larger ones keep
#: SKETCH_WORDS words of a sketch with as many words as the band's largest set has shingles.
SMALL_SET = 64
SKETCH_WORDS = 64
#: Linked sets agree on at least this share of such words on average; so many standard
#: deviations below it are allowed for, which a linked pair misses less than once in a million.
AGREEING_SHARE = 0.65
DEVIATIONS = 5.0
#: Documents compared in one block; a larger group is dealt out as pairs of blocks.
BLOCK = 512


def _band_words(shingles: np.ndarray, band: int) -> tuple[int, np.ndarray]:
    """The non-empty sketch words of a set in a size band, and how many of the commonest may be left out."""
    n, largest = len(shingles), 1 << band
    hashes = mix(shingles ^ np.uint64(band + 1))
    if largest <= SMALL_SET:
        words = hashes
        # Linked sets differ in at most (n + n / 0.75) / 7 = n / 3 shingles.
        agree = n - n // 3
    else:
        place = (hashes >> np.uint64(8)) % np.uint64(largest)
        hashes, place = hashes[place < SKETCH_WORDS], place[place < SKETCH_WORDS].astype(np.int64)
        sketch = np.zeros(SKETCH_WORDS, dtype=np.uint64)
        np.bitwise_xor.at(sketch, place, hashes)
        used = np.unique(place)
        words = sketch[used]
        share = AGREEING_SHARE
        agree = math.floor(len(words) * share - DEVIATIONS * math.sqrt(len(words) * share * (1 - share)))
    return max(0, agree - 1), words


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, left, right, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            n.append(len(shingles))
            left.append(int(np.bitwise_xor.reduce(shingles, initial=np.uint64(0)).view(np.int64)))
            right.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
            if not n[-1]:
                bands.append([])
                continue
            band = (n[-1] - 1).bit_length()
            views = [band, band + 1] if 4 * n[-1] > 3 * (1 << band) else [band]
            bands.append([{"skip": s, "words": w.view(np.int64)} for s, w in (_band_words(shingles, b) for b in views)])
        kind = pa.list_(pa.struct([("skip", pa.int32()), ("words", pa.list_(pa.int64()))]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(left, pa.int64()), pa.array(right, pa.int64()),
             pa.array(bands, kind)], names=["doc_id", "n_shingles", "left", "right", "bands"])


def _linked(sets: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
    """For each set, the first set of its linked component; sets of one block meet only if there is one block."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        a, b = np.searchsorted(shingle, [first, first + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[a:b], shingle[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    link = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    if blocks.min() != blocks.max():
        link &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(link, True)
    root = np.arange(len(sets))
    while True:
        least = np.where(link, root[None, :], len(sets)).min(axis=1)
        if (least == root).all():
            return root
        root = least


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join the components of each group; rows arrive sorted by group."""
    group, ids, sets, blocks = None, [], [], []

    def links() -> pa.RecordBatch:
        root = _linked(sets, np.array(blocks)) if len(sets) > 1 else np.zeros(len(sets), dtype=int)
        own = np.array(ids, dtype=np.int64)
        out = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(own[out]), pa.array(own[root[out]])], names=["a", "b"])

    for batch in batches:
        keys = zip(batch.column("hub").to_pylist(), batch.column("tile").to_pylist(),
                   batch.column("doc_id").to_pylist(), batch.column("block").to_pylist())
        for (hub, tile, doc_id, block), shingles in zip(keys, shingle_sets(batch.column("text"))):
            if (hub, tile) != group:
                if group is not None:
                    yield links()
                group, ids, sets, blocks = (hub, tile), [], [], []
            ids.append(doc_id)
            sets.append(shingles)
            blocks.append(block)
    if group is not None:
        yield links()


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words end at white space, A-Z count as a-z.  A document's set is its distinct
    runs of five words, or all its words if it has fewer.  component_id is the
    smallest doc_id reachable over links, the document itself included; a
    document without words links with nothing.  Equal sets are compared once.
    Rows without doc_id are left out; repeated rows each get a row.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs)
    sketched = keep(texts.mapInArrow(
        _sketched, "doc_id long, n_shingles long, left long, right long, bands array<struct<skip:int,words:array<long>>>"), "sketches")
    same = ["n_shingles", "left", "right"]
    classes = keep(sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))

    # Leaving out the commonest words that linked documents can spare keeps shared passages from gathering everyone.
    words = sketched.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", F.posexplode("bands").alias("view", "band")).select(
        "doc_id", "view", "band.skip", F.explode("band.words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    meeting = words.join(counts, "word").groupBy("doc_id", "view", "skip").agg(
        F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("w"))
    meeting = keep(meeting.select("doc_id", F.explode(F.expr("slice(w.word, skip + 1, size(w))")).alias("word")), "meeting")

    # All that meet at a word are compared in the group of its lowest-hashed document, so equal groups merge.
    hubs = meeting.groupBy("word").agg(F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("m"), F.count("*").alias("n"))
    groups = keep(meeting.join(hubs.where("n > 1").select("word", F.col("m.doc_id").alias("hub")), "word")
                  .select("hub", "doc_id").distinct(), "groups")
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tiles = groups.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).select(
        "hub", "doc_id", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "hub", "doc_id", "block", (F.least("block", "other").cast("long") * (1 << 31) + F.greatest("block", "other")).alias("tile"))
    rows = tiles.join(texts.dropDuplicates(["doc_id"]), "doc_id").repartition("hub", "tile").sortWithinPartitions("hub", "tile")
    links = rows.select("hub", "tile", "doc_id", "block", "text").mapInArrow(_compared, "a long, b long")

    joined = connected_components(links)
    named = classes.join(joined, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return sketched.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their component, with all their columns."""
    firsts = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").select(*docs.columns)
