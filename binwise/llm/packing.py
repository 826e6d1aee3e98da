"""Documents packed into few training sequences of a fixed length.

Only how many pieces there are of each length matters for the plan, and there are
no more lengths than tokens in a sequence.  So the plan is made from that count
alone, and every piece then finds its place by its length and its rank among the
pieces of that length.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwise.llm.tables import keep, texts_of
from binwise.llm.words import slice_hashes, text_chunks, word_bounds
from binwise.session import ship_package

#: Pieces longer than a quarter of a sequence are large; they are rounded up within so many groups of equal count.
LARGE_SHARE = 4
GROUPS = 16
#: Distinct words whose ids a Python worker remembers before it starts afresh; about 30 bytes each.
REMEMBERED = 1_000_000
#: The tokenizer drops white space and parts letters from punctuation, so what lies between has ids of its own.
LETTERS = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
MARKS = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])


class WordIds:
    """Token ids of texts, each different word tokenized once.

    The ids of all words lie one after another; a word is found by its hash in a sorted array.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.sizes, self.ids = np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for k in range(0, len(words), 2000) for e in self.tokenizer.encode_batch_fast(words[k:k + 2000], add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], dtype=np.int32)
        starts = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum()))])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (np.insert(old, place, new) for old, new in (
            (self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data`` and where those of each text begin."""
        cuts = np.flatnonzero(LETTERS[data[:-1]] & MARKS[data[1:]]) + 1
        starts, ends = word_bounds(data, np.union1d(offsets, cuts))
        hashes = slice_hashes(data, starts, ends, lower=False)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        different, first = np.unique(hashes, return_index=True)
        place = np.searchsorted(self.hashes, different)
        new = place == len(self.hashes)
        new[~new] = self.hashes[place[~new]] != different[~new]
        if new.any():
            text = data.tobytes()
            self._learn(different[new], [text[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = np.searchsorted(self.hashes, hashes)
        sizes = self.sizes[place].astype(np.int64)
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[place] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]


_tokenizers: dict[str, WordIds] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of each document, numbered by length within the task that made them."""
    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(tokenizer_file) or _tokenizers.setdefault(tokenizer_file, WordIds(tokenizer_file))
        task, ranks, end = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64), np.array([end_id], dtype=np.int32)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                every, first = tokenizer.encode(data, offsets)
                rows = []
                for k, doc_id in enumerate(batch.column("doc_id").slice(row, len(offsets) - 1).to_pylist()):
                    ids = np.concatenate([every[first[k]:first[k + 1]], end])
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        length = len(own)
                        rows.append((doc_id, piece, start, length, zlib.crc32(own.astype("<u4").tobytes()), task, int(ranks[length]),
                                     own if with_ids else None))
                        ranks[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    return texts_of(docs).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long, ids array<int>")


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("task", pa.int32()), ("place", pa.int64()), ("ids", pa.list_(pa.int32()))])


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for counts[length] pieces of each length in sequences of ``capacity``.

    Rows (length, rank, per_sequence, sequence, offset): the pieces of that length
    from that rank on fill sequences from that number on, so many in each, side by
    side from the offset; a row holds up to the next rank of its length.
    """
    places: list[tuple[int, int, int, int, int]] = []
    rank = dict.fromkeys(counts, 0)
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, sequences) by free tokens
    sequences = 0

    # Linear grouping: large pieces in descending order, in groups of equal count that count as their largest.
    large = [[length, counts[length]] for length in sorted(counts, reverse=True) if length > capacity // LARGE_SHARE]
    share, groups = -(-sum(n for _, n in large) // GROUPS) or 1, []
    for length, n in large:
        while n:
            if not groups or groups[-1][1] == share:
                groups.append([length, 0, deque()])
            took = min(n, share - groups[-1][1])
            groups[-1][1] += took
            groups[-1][2].append([length, took])
            n -= took

    # Configurations of few rounded sizes, the fullest first, each as often as its groups allow.
    mixes = (mix for k in range(1, LARGE_SHARE) for mix in itertools.combinations_with_replacement(range(len(groups)), k))
    mixes = [mix for mix in mixes if sum(groups[g][0] for g in mix) <= capacity]
    for mix in sorted(mixes, key=lambda mix: -sum(groups[g][0] for g in mix)):
        times = min(groups[g][1] // mix.count(g) for g in mix)
        at = 0
        # Actual pieces take the places of the rounded ones, in stretches where every place has one length.
        slots = [_take(groups[g][2], times) for g in mix]
        for g in mix:
            groups[g][1] -= times
        while at < times:
            stretch, offset = min(slot[0][1] for slot in slots), 0
            for slot in slots:
                length = slot[0][0]
                places.append((length, rank[length], 1, sequences + at, offset))
                rank[length] += stretch
                offset += length
                slot[0][1] -= stretch
                if not slot[0][1]:
                    slot.popleft()
            room[capacity - offset].append((sequences + at, stretch))
            at += stretch
        sequences += times

    # Small pieces in descending order go where they leave the least room.
    for length in sorted(counts, reverse=True):
        left = counts[length] if length <= capacity // LARGE_SHARE else 0
        while left:
            free = next((r for r in range(length, capacity + 1) if room[r]), None)
            if free is None:
                free = capacity
                new = -(-left // (capacity // length))
                room[free].append((sequences, new))
                sequences += new
            first, n = room[free].pop()
            each = min(free // length, left)
            used = min(n, left // each)
            places.append((length, rank[length], each, first, capacity - free))
            rank[length] += each * used
            left -= each * used
            room[free - each * length].append((first, used))
            if used < n:
                room[free].append((first + used, n - used))
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def _take(queue: deque, n: int) -> deque:
    """The next ``n`` pieces of a queue of [length, count]."""
    out: deque = deque()
    while n:
        length, there = queue[0]
        took = min(n, there)
        out.append([length, took])
        n -= took
        queue[0][1] -= took
        if not queue[0][1]:
            queue.popleft()
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Only documents longer than ``capacity`` are cut.  Each
    sequence holds its pieces without gaps.  ``ids`` is null without ``with_ids``.
    Rows without doc_id are left out; repeated rows are packed each.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = keep(tokenized_pieces(docs, path, capacity, end_id, with_ids), "pieces")
    tasks = keep(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    # At most ``capacity`` rows reach the driver.
    plan = plan_sequences({r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    keys = (plan[:, 0] << 44) | plan[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << 44) | rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length),
                   batch.column("ids")],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    ranked = pieces.join(tasks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank", "ids").mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids array<int>")
