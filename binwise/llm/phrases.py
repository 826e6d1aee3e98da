"""Phrases whose words occur together more than apart, counted exactly for each language.

A sample of the documents proposes phrases.  One pass over all documents then counts
these and their border: phrases not proposed whose parts all were.  Every frequent
phrase that was missed has a part on that border, so while frequent phrases turn up
there, another pass counts what extends them; without any, the counts are complete.

The proposed phrases travel to the workers as a bit field of fixed size, which can make
a pass count more than it has to, never less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.llm.bitfield import bit_field, in_field
from binwise.llm.tables import keep
from binwise.llm.words import mix, slice_hashes, text_chunks, word_bounds
from binwise.session import ship_package

#: Words in a phrase, and how often one occurs in its language at least.
LONGEST = 4
FREQUENT = 30
#: One document in so many belongs to the sample, which proposes phrases that occur there so often.
SAMPLE_SHARE = 64
SAMPLE_FREQUENT = 2
#: Word sequences a worker gathers before it adds up equal ones and sends them on.
GATHERED = 1 << 18
#: A phrase goes if a longer one holds it in at least this percentage of its occurrences.
HELD_PERCENT = 80

#: What ends a piece of text, and what ends a word.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
WORD_ENDS = PIECE_ENDS | np.isin(np.arange(256), [*b" \t"])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = pa.schema([("head", pa.int64()), ("tail", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])


def _joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of all its words but the last and all but the first."""
    return mix(head * _ODD + tail)


def _has(field: np.ndarray | None, phrases: np.ndarray) -> np.ndarray:
    """Whether each phrase is in the field; without a field all are."""
    return np.ones(len(phrases), dtype=bool) if field is None else in_field(field, phrases)


def _sequences(words: np.ndarray, left: np.ndarray, known: np.ndarray | None, counted: np.ndarray | None
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(heads, tails) of the phrases of 2, 3, ... words whose parts are known, without those counted before.

    ``left`` is how many words follow in the same piece, the word itself included.
    """
    hashes, inside = words, _has(known, words)
    before = _has(counted, words) if counted is not None else np.zeros(len(words), dtype=bool)
    for size in range(2, LONGEST + 1):
        at = np.flatnonzero(inside[:-1] & inside[1:] & (left[:-1] >= size))
        head, tail, old = hashes[at], hashes[at + 1], before[at] & before[at + 1]
        yield head[~old], tail[~old]
        if size < LONGEST:
            own = _joined(head, tail)
            hashes, inside, before = np.zeros_like(words), np.zeros(len(words), dtype=bool), np.zeros(len(words), dtype=bool)
            hashes[at], inside[at] = own, _has(known, own)
            if counted is not None:
                before[at] = old & _has(counted, own)


def _added_up(heads: list[np.ndarray], tails: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each phrase among the gathered ones."""
    head, tail = np.concatenate(heads), np.concatenate(tails)
    heads.clear()
    tails.clear()
    _, own, n = np.unique(_joined(head, tail), return_index=True, return_counts=True)
    none = pa.nulls(len(own), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(head[own].view(np.int64)), pa.array(tail[own].view(np.int64)), none, none, pa.array(n)], schema=_COUNTS)


def count_phrases(docs: DataFrame, known: np.ndarray | None, counted: np.ndarray | None = None) -> DataFrame:
    """(head, tail, lang, word, n): occurrences of phrases both of whose parts are in ``known``.

    A word has itself as head, no tail (0), and its language and spelling; a row of a
    language without word counts all its words (head 0).  Phrases whose parts are in
    ``counted`` too, and all words then, were counted by an earlier pass.
    """
    ship_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        heads: list[np.ndarray] = []
        tails: list[np.ndarray] = []
        spelled: dict[tuple[int, int], list] = {}

        def words_so_far() -> pa.RecordBatch:
            columns = zip(*[(head, tail, *row) for (head, tail), row in spelled.items()])
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.array(c, dtype=np.uint64).view(np.int64)) if k < 2 else pa.array(c, _COUNTS.types[k])
                 for k, c in enumerate(columns)], schema=_COUNTS)
            spelled.clear()
            return batch

        for batch in batches:
            langs = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], dtype=np.int32)
            known_names, salts = list(names), slice_hashes(*_name_slices(list(names)))
            for row, data, offsets in text_chunks(batch.column("text")):
                pieces = np.union1d(offsets, np.flatnonzero(PIECE_ENDS[data]))
                starts, ends = word_bounds(data, pieces, WORD_ENDS)
                if not len(starts):
                    continue
                lang = langs[row + np.searchsorted(offsets, starts, side="right") - 1]
                words = mix(slice_hashes(data, starts, ends) ^ salts[lang])
                last = np.searchsorted(starts, pieces)
                left = np.repeat(last[1:], np.diff(last)) - np.arange(len(words))
                if counted is None:
                    text = data.tobytes()
                    for key, at, n in zip(*(x.tolist() for x in np.unique(words, return_index=True, return_counts=True))):
                        if (key, 0) in spelled:
                            spelled[key, 0][2] += n
                        else:
                            spelled[key, 0] = [known_names[lang[at]], text[starts[at]:ends[at]].lower().decode(), n]
                    for k, n in zip(*(x.tolist() for x in np.unique(lang, return_counts=True))):
                        spelled.setdefault((0, int(salts[k])), [known_names[k], None, 0])[2] += n
                    if len(spelled) > GATHERED // 4:
                        yield words_so_far()
                for head, tail in _sequences(words, left, known, counted):
                    heads.append(head)
                    tails.append(tail)
                if sum(map(len, heads)) >= GATHERED:
                    yield _added_up(heads, tails)
        if heads:
            yield _added_up(heads, tails)
        if spelled:
            yield words_so_far()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parts = rows.mapInArrow(counts, "head long, tail long, lang string, word string, n long")
    return parts.groupBy("head", "tail", "lang", "word").agg(F.sum("n").alias("n"))


def _name_slices(langs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The names of languages as bytes and where each begins and ends."""
    encoded = [x.encode() + b"\0" for x in langs]
    ends = np.cumsum([len(x) for x in encoded])
    return np.frombuffer(b"".join(encoded), dtype=np.uint8), ends - [len(x) for x in encoded], ends


def _with_phrase(counts: DataFrame) -> DataFrame:
    """Counted rows with ``phrase``, the hash of the whole phrase."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail = (batch.column(c).to_numpy().view(np.uint64) for c in ("head", "tail"))
            phrase = np.where(tail == 0, head, _joined(head, tail))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(phrase.view(np.int64))], names=[*batch.schema.names, "phrase"])

    return counts.mapInArrow(named, "head long, tail long, lang string, word string, n long, phrase long")


def _field(counts: DataFrame) -> np.ndarray:
    """The bit field of all phrases in ``counts``."""
    return bit_field(counts.where("head != 0"), "phrase")


def frequent_phrases(docs: DataFrame, least: int = FREQUENT) -> DataFrame:
    """(head, tail, lang, word, n, phrase) of all phrases of up to LONGEST words that occur ``least`` times in their language.

    Includes the row of each language that counts all its words (head 0).
    """
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_SHARE)) == 0)
    known, counted = _field(_with_phrase(count_phrases(sample, None).where(F.col("n") >= SAMPLE_FREQUENT))), None
    passes = []
    while True:
        found = count_phrases(docs, known, counted).where((F.col("n") >= least) | (F.col("head") == 0))
        passes.append(keep(_with_phrase(found), "phrase_counts"))
        failed = _field(passes[-1]) & ~known
        if not failed.any():
            break
        counted, known = known, known | failed
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    return every


#: Rows of one common word or phrase are dealt to so many tasks when its counts are looked up.
SPREAD = 16


def _look_up(rows: DataFrame, part: str, other: str, parts: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``columns`` of the phrase that ``part`` names; frequent parts are dealt by ``other``.

    Both sides are sorted and merged: the copies hold far more than the file they come from, so a broadcast
    chosen by the size of that file would not fit the driver.
    """
    copies = parts.select(F.col("phrase").alias(part), *columns, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("__deal"))
    return rows.withColumn("__deal", F.pmod(other, F.lit(SPREAD)).cast("int")).join(copies.hint("merge"), [part, "__deal"]).drop("__deal")


def with_parts(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more: lang, phrase, head, tail, size, text, a, firsts, lasts.

    ``firsts`` and ``lasts`` count the phrase's first and last 1, 2, ... words.
    """
    plain = counts.where("head != 0")
    parts = plain.where("tail = 0").select("lang", "phrase", F.lit(1).alias("size"), F.col("word").alias("text"), F.col("word").alias("last"),
                                           F.col("n").alias("a"), F.array("n").alias("firsts"), F.array("n").alias("lasts"))
    rest = plain.where("tail != 0").select("phrase", "head", "tail", F.col("n").alias("a"))
    levels = []
    for size in range(2, LONGEST + 1):
        own = _look_up(rest, "head", "tail", parts.withColumnRenamed("text", "begin"), "lang", "begin", "firsts")
        own = _look_up(own, "tail", "head", parts, "last", "lasts")
        parts = keep(own.select(
            "lang", "phrase", "head", "tail", F.lit(size).alias("size"), F.concat_ws(" ", "begin", "last").alias("text"), "last", "a",
            F.concat("firsts", F.array("a")).alias("firsts"), F.concat("lasts", F.array("a")).alias("lasts")), f"phrases_of_{size}")
        levels.append(parts)
    every = levels[0]
    for more in levels[1:]:
        every = every.unionByName(more)
    return every.drop("last")


def cut_score(a: str | Column, left: str | Column, right: str | Column) -> Column:
    """floor(2000000 * a / (left + right)), exact for all counts."""
    wide = "decimal(20,0)"
    left, right, a = (F.col(x) if isinstance(x, str) else x for x in (left, right, a))
    return F.call_function("div", a.cast(wide) * 2000000, left.cast(wide) + right.cast(wide))


def collocations(docs: DataFrame, top: int = 2000, least: int = FREQUENT) -> DataFrame:
    """The ``top`` phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to LONGEST words that occurs a times is cut where it holds together
    least: its score is floor(2000000 * a / (l + r)) with l and r the occurrences of the
    two parts.  A phrase that mostly occurs within one longer phrase is left out.
    Phrases do not cross punctuation or line ends; A-Z are lower-cased.  n counts the
    words of the language; a null language is ``und``.  Null and empty texts hold no
    words, repeated rows count each, and an empty table gives no rows.
    """
    counts = frequent_phrases(docs, least)
    phrases = with_parts(counts)
    # A longer phrase is never more frequent than the one a word shorter within it, so those decide.
    held = phrases.where("size > 2").select(F.explode(F.array("head", "tail")).alias("phrase"), "a").groupBy("phrase").agg(
        F.max("a").alias("held"))
    free = phrases.join(held.hint("merge"), "phrase", "left").where(
        F.col("held").isNull() | (F.col("held").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * HELD_PERCENT))
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        F.get("firsts", k - 1).alias("l"), F.get("lasts", F.col("size") - k - 1).alias("r"), k.alias("k")))
    scored = F.transform(cuts, lambda c: F.struct(
        cut_score("a", c["l"], c["r"]).alias("score"), c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r")))
    best = free.select("lang", F.col("text").alias("phrase"), "a", F.array_min(scored).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("head = 0").select("lang", "n")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
