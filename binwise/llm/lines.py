"""Near-duplicate lines of the whole corpus, by MinHash over character shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.llm.components import connected_components
from binwise.llm.tables import keep, texts_of

#: A shingle is so many characters from the start of a word on, across spaces; words longer than
#: that have one from every character on until their end is read.
SHINGLE = 12
#: Lines are near-duplicates when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 75
#: Lines meet when both hashes of a band agree; a pair at the least similarity is missed about once in 750.
BANDS, HASHES_PER_BAND = 8, 2
#: Lines compared in one block; a larger group is dealt out as pairs of blocks.
BLOCK = 128


def shingles(line: Column) -> Column:
    """Distinct hashes of the shingles of a line, which hold each of its words in full."""
    return F.array_distinct(F.transform(F.regexp_extract_all(
        F.lower(line), F.lit(rf"(?s)(?=(.{{1,{SHINGLE}}}))(?:\S(?=\S{{{SHINGLE}}})|\S+)"), F.lit(1)), lambda s: F.xxhash64(s)))


def _bands(hashes: Column) -> Column:
    """Band keys: the least of the shingles hashed anew with a seed stands for one random order of them."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(F.lit(seed), h)))

    return F.array(*[F.xxhash64(F.lit(b), *[least(b * HASHES_PER_BAND + k) for k in range(HASHES_PER_BAND)])
                     for b in range(BANDS)])


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no from 0, line) of every line with a word; null texts have none."""
    return texts_of(docs).select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "line")).where(
        F.col("line").rlike(r"\S"))


def _united(members: Column, one_block: Column) -> Column:
    """Array of (id, root): lines of a tile (id, block, s) with one root are linked through each other.

    Lines are taken one by one; each is compared with all before it and unites
    the roots of those similar to it.  A tile of ``one_block`` compares all its lines, any
    other only those of different blocks.
    """
    def similar(x: Column, y: Column) -> Column:
        common, both = F.size(F.array_intersect(x["s"], y["s"])), F.size(x["s"]) + F.size(y["s"])
        return ((one_block | (x["block"] != y["block"])) & (100 * F.size(x["s"]) >= PERCENT * F.size(y["s"]))
                & (100 * F.size(y["s"]) >= PERCENT * F.size(x["s"])) & (100 * common >= PERCENT * (both - common)))

    def add(before: Column, x: Column) -> Column:
        roots = F.transform(F.filter(before, lambda y: similar(x, y)), lambda y: y["root"])
        # A one-element array holds the roots, so that they are found once.
        return F.transform(F.array(roots), lambda met: F.concat(
            F.transform(before, lambda y: F.when(F.array_contains(met, y["root"]), _member(
                y, F.least(x["id"], F.array_min(met)))).otherwise(y)),
            F.array(_member(x, F.least(x["id"], F.array_min(met))))))[0]

    none = F.array().cast("array<struct<id:bigint,block:int,s:array<bigint>,root:bigint>>")
    return F.aggregate(members, none, add, lambda done: F.transform(done, lambda y: F.struct(y["id"].alias("id"), y["root"].alias("root"))))


def _member(line: Column, root: Column) -> Column:
    return F.struct(line["id"].alias("id"), line["block"].alias("block"), line["s"].alias("s"), root.alias("root"))


def similar_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, line_no, component_id, kept.

    Equal lines, and lines whose shingles are similar enough, share a component;
    its first line in order of doc_id and line_no is kept.  Rows without doc_id
    are left out; of repeated rows each line gets a row of its own.
    """
    rows = lines_of(docs).select("doc_id", "line_no", F.xxhash64("line").alias("id"), shingles(F.col("line")).alias("s"))
    rows = keep(rows.select("doc_id", "line_no", "id", _bands(F.col("s")).alias("bands")), "lines")
    own = keep(rows.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("at")), "own_lines")

    # All that meet in a band are compared in the group of its least line, so groups that several bands find merge.
    meeting = rows.select("id", F.explode("bands").alias("band"))
    hubs = keep(meeting.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where(
        "hub <> last").select("band", "hub"), "line_hubs")
    groups = keep(meeting.join(hubs, "band").select("hub", "id").distinct(), "line_groups")
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tiles = groups.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).select(
        "*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))

    # Only the first of equal lines in a group is measured; each text moves once.
    needed = groups.select("id").distinct().join(own, "id").select("at.*", "id")
    place = ["doc_id", "line_no", "id"]
    found = lines_of(docs).withColumn("id", F.xxhash64("line")).join(needed, place).dropDuplicates(place)
    sets = keep(found.select("id", shingles(F.col("line")).alias("s")), "line_sets")
    compared = tiles.join(sets, "id").groupBy(
        "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("id", "block", "s")).alias("members"))
    links = compared.select(F.explode(_united(F.col("members"), F.col("low") == F.col("high"))).alias("m")).select(
        F.col("m.id").alias("a"), F.col("m.root").alias("b"))

    linked = connected_components(links).join(own, F.col("node") == F.col("id")).select("id", "component", "at")
    firsts = linked.groupBy("component").agg(F.min("at").alias("first"))
    linked = keep(linked.join(firsts, "component").select("id", "component", "first"), "linked_lines")
    return rows.join(own, "id").join(linked, "id", "left").select(
        "doc_id", "line_no", F.coalesce("component", "id").alias("component_id"),
        (F.struct("doc_id", "line_no") == F.coalesce("first", "at")).alias("kept"))


def drop_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines of each text, joined by line feeds; doc_id must be unique."""
    kept = similar_lines(docs).where("kept").select("doc_id", "line_no").join(lines_of(docs), ["doc_id", "line_no"])
    texts = kept.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("l")).select(
        F.col("doc_id").alias("__id"), F.array_join("l.line", "\n").alias("__text"))
    return docs.join(texts, F.col("doc_id") == F.col("__id"), "left").withColumn(
        "text", F.coalesce("__text", F.lit(""))).select(*docs.columns)
