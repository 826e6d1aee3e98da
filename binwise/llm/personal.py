"""Personal data in texts: four kinds by their form, more by the words around them.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.  They
are the seeds for finding identifiers without such a form.  A word next to which the
corpus mostly has personal data is a pattern; what stands next to good patterns is
taken for personal data too, which makes more patterns good, until nothing changes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.llm.bitfield import bit_field, in_field
from binwise.llm.tables import keep
from binwise.llm.words import text_chunks, word_bounds, word_hashes
from binwise.session import ship_package

#: Kinds found by their form, in the order used for lists of spans.
KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only the words around them give away.
BY_CONTEXT = "context"

#: An identifier has so many digits, or an @; longer words than LONGEST are none.
LEAST_DIGITS = 4
LONGEST = 64
#: A pattern has held so many different identifiers known before.
SUPPORT = 5
#: In so many of the places next to it a pattern has an identifier of any kind; common words are none.
LEAST_SHARE = 0.1
#: How sure patterns together have to be: each is as sure as its share of places that hold known identifiers.
SURE = 0.8

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit or an @, and what is not part of an identifier at its ends.
_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_EDGES = "\"'`()[]{}<>|,.;:!?*&$%#="
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the longest local part before an @ that no earlier address holds."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _value(digits: str) -> int:
    """The number that ``digits`` write, or 1000 for all above."""
    digits = digits.lstrip("0")
    return int(digits or 0) if len(digits) <= 3 else 1000


def luhn(digits: str) -> bool:
    """Whether a number's check digit fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def spans_by_form(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data of the four kinds, by kind and start."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_value(p) <= 255 for p in m.groups())]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Words that could identify somebody, without those that ``known`` spans touch."""
    taken = sorted(known, key=lambda s: s[1])
    k = 0
    for m in _WORD.finditer(text):
        start, end = m.span()
        start += len(m[0]) - len(m[0].lstrip(_EDGES))
        end = start + len(m[0].strip(_EDGES))
        while k < len(taken) and taken[k][2] <= start:
            k += 1
        word = text[start:end]
        if len(word) <= LONGEST and not (k < len(taken) and taken[k][1] < end) and (
                "@" in word or len(_NOT_DIGIT.sub("", word)) >= LEAST_DIGITS):
            yield start, end


def _with_neighbours(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The spans with hashes of their own text and of the words before and after (null at the ends of the text)."""
    data = text.encode()
    bounds = np.array([0, len(data)])
    words, _ = word_hashes(np.frombuffer(data, dtype=np.uint8), bounds)
    starts, _ = word_bounds(np.frombuffer(data, dtype=np.uint8), bounds)
    # Code points to bytes, from left to right.
    places = sorted({p for _, start, end in spans for p in (start, end - 1)})
    at, before, byte = {}, 0, 0
    for p in places:
        byte += len(text[before:p].encode())
        at[p], before = byte, p
    words = words.view(np.int64).tolist()
    for kind, start, end in spans:
        first, last = (int(np.searchsorted(starts, at[p], side="right")) - 1 for p in (start, end - 1))
        value = int.from_bytes(hashlib.blake2b(text[start:end].lower().encode(), digest_size=8).digest(), "little", signed=True)
        yield {"kind": kind, "start": start, "end": end, "value": value, "before": words[first - 1] if first else None,
               "after": words[last + 1] if last + 1 < len(words) else None}


_SPAN = "struct<kind:string,start:bigint,end:bigint,value:bigint,before:bigint,after:bigint>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), *[(c, pa.int64()) for c in ("start", "end", "value", "before", "after")]]))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): personal data of the four kinds, and words that might be (kind ``context``)."""
    ship_package(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                spans = spans_by_form(text)
                spans += [(BY_CONTEXT, *span) for span in _identifiers(text, spans)]
                rows.append(list(_with_neighbours(text, spans)) if spans else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPANS)], names=["doc_id", "spans"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(found, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<{_SPAN}>")


def _occurrences(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(word, places): how often each word of the bit field occurs."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for _, data, offsets in text_chunks(batch.column("text")):
                hashes, _ = word_hashes(data, offsets)
                own.append(hashes[in_field(words, hashes)])
            word, n = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    parts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(counts, "word long, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("places"))


def known_by_context(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(value): identifiers without a form of their own that stand where personal data stands.

    ``spans`` are the candidates of ``docs``.  A pattern is a word and the side an
    identifier stands on.  It is as sure as the share of its places that hold known
    identifiers, once SUPPORT different ones are known; an identifier becomes known when
    all its patterns together are SURE.
    """
    each = spans.select(F.explode("spans").alias("s")).select("s.*")
    sides = F.array(F.struct(F.col("before").alias("word"), F.lit("before").alias("side")),
                    F.struct(F.col("after").alias("word"), F.lit("after").alias("side")))
    edges = each.select("value", (F.col("kind") != BY_CONTEXT).alias("seed"), F.explode(sides).alias("p")).where("p.word is not null")
    edges = edges.groupBy("p.word", "p.side", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    patterns = edges.groupBy("word", "side").agg(F.sum("n").alias("held"), F.count("*").alias("different")).where(F.col("different") >= SUPPORT)
    patterns = keep(patterns, "patterns")
    places = _occurrences(docs, bit_field(patterns, "word"))
    patterns = patterns.join(places, "word").where(F.col("held") >= LEAST_SHARE * F.col("places")).select("word", "side", "places")
    edges = keep(edges.join(patterns, ["word", "side"]), "pattern_places")
    known = keep(edges.where("seed").select("value").distinct(), "known_identifiers")
    new = None
    while True:
        sure = edges.join(known, "value").groupBy("word", "side").agg(
            F.least(F.sum("n") / F.first("places"), F.lit(1.0)).alias("sure"), F.count("*").alias("different")).where(
            F.col("different") >= SUPPORT)
        doubt = edges.join(known, "value", "left_anti").join(sure, ["word", "side"]).groupBy("value").agg(
            F.product(1 - F.col("sure")).alias("doubt"))
        more = keep(doubt.where(F.col("doubt") <= 1 - SURE).select("value"), "identifiers_by_context")
        new = more if new is None else new.unionByName(more)
        if more.isEmpty():
            return new
        known = known.unionByName(more)


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans (kind, start, end) of its personal data, by kind and start.

    Places are code points, ends exclusive.  Kinds are those of KINDS, whatever stands
    around them, and then ``context``.  A null or empty text holds none.  Repeated
    rows and rows without doc_id stay.
    """
    found = keep(candidate_spans(docs).withColumn("row", F.monotonically_increasing_id()), "personal_candidates")
    by_context = found.select("row", F.explode(F.filter("spans", lambda s: s["kind"] == BY_CONTEXT)).alias("s"))
    added = by_context.join(known_by_context(docs, found), F.col("s.value") == F.col("value")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("s.start", "s.end"))).alias("added"))
    by_form = F.transform(F.filter("spans", lambda s: s["kind"] != BY_CONTEXT), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    others = F.transform(F.coalesce("added", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")),
                         lambda s: F.struct(F.lit(BY_CONTEXT).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(added, "row", "left").select("doc_id", F.concat(by_form, others).alias("spans"))
