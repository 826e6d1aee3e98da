"""Credentials in texts, told apart by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.llm.tables import keep

#: Kinds of candidates in the order used for spans that start together: the pattern,
#: the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "vendor": (r"(?:gh[pousr]_|xox[abprs]-|sk-|AIza)[A-Za-z0-9_-]{16,}", 0, 16),
}
#: Kinds reported wherever they occur; the others count only when few owners share the value.
ALWAYS = ("assign", "access", "hex")
#: A value held by so many owners is a copied example, not a live credential.
COPIED_OWNERS = 3


def _spans(text: Column, kind: str, order: int) -> Column:
    """Array of (start, kind_order, end, kind, value hash) of the matches, in code points."""
    pattern, group, least = PATTERNS[kind]
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    found = F.transform(F.arrays_zip(between.alias("gap"), matches.alias("hit"), values.alias("value")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
                                           x["value"].alias("value")))
    span = "array<struct<start:bigint,place:int,end:bigint,kind:string,size:int,value:bigint>>"
    walked = F.aggregate(
        F.filter(found, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(span).alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["hit"]).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), F.lit(order).alias("place"),
                (acc["at"] + x["gap"] + x["hit"]).alias("end"), F.lit(kind).alias("kind"),
                F.length(x["value"]).alias("size"), F.xxhash64(x["value"]).alias("value"))).cast(span)).alias("out")),
        lambda acc: acc["out"])
    return F.when(text.rlike(pattern), F.filter(walked, lambda s: s["size"] >= least)).otherwise(F.array().cast(span))


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """(row, doc_id, text_hash, spans) for every document; each span has start, place, end, kind, owners, repositories, live.

    Candidates are counted over the corpus by value: one found under fewer than
    COPIED_OWNERS owners is live, one that more owners hold is a copied example.
    Values whose owner is unknown count as held by one more owner.  A null text
    holds no secrets; rows without doc_id are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*[_spans(text, kind, k) for k, kind in enumerate(PATTERNS)]).alias("spans"))
    found = keep(found.withColumn("row", F.monotonically_increasing_id()), "candidates")
    each = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("s"))
    held = each.groupBy(F.col("s.value").alias("value")).agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    judged = each.join(held, F.col("s.value") == F.col("value")).select(
        "row", "s.start", "s.place", "s.end", "s.kind", "owners", "repositories", (F.col("owners") < COPIED_OWNERS).alias("live"))
    judged = judged.where(F.col("kind").isin(*ALWAYS) | F.col("live"))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "place", "end", "kind", "owners", "repositories", "live"))).alias("spans"))
    return found.select("row", "doc_id", "text_hash").join(spans, "row", "left")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts by kind, base_sha256, spans, n_live, n_copied.

    ``spans`` lists kind:start:end (code points, end exclusive) by start;
    base_sha256 is the digest of that list without the kinds the frequency adds.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string,owners:bigint,repositories:bigint,live:boolean>>")
    spans = F.coalesce(F.col("spans"), none)
    return secret_spans(docs).select(
        "doc_id", *[of_kind(kind) for kind in ALWAYS], F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*ALWAYS))), 256).alias("base_sha256"),
        listed(spans).alias("spans"), F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(spans, lambda s: ~s["live"])).cast("long").alias("n_copied"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live credential overwritten by asterisks of the same length.

    Copied examples stay readable.  Rows, columns and text lengths do not change.
    Rows without doc_id are left out.
    """
    live = secret_spans(docs).where("exists(spans, s -> s.live)").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.expr("filter(spans, s -> s.live)").alias("__spans")).dropDuplicates(
        ["__id", "__hash"])
    masked = F.aggregate("__spans", F.col("text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit("*"), (s["end"] - s["start"]).cast("int")), (s["start"] + 1).cast("int"), F.lit(-1)))
    return docs.where(F.col("doc_id").isNotNull()).join(
        # One doc_id may stand on several texts; equal texts have equal spans.
        live, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left").withColumn(
        "text", F.when(F.col("__spans").isNotNull(), masked).otherwise(F.col("text"))).select(*docs.columns)
