"""Ordered, row-counted windows over each bin's readings that survive hot bins.

Most features look a fixed number of readings back or ahead within one bin
("the fill 6 readings ago", "inflow over the next 6 readings").  A plain
``Window.partitionBy("bin_id")`` sends every reading of a bin to one task, and
one faulty sensor can hold a large share of all rows.  ``over_bins`` keeps the
plain window for ordinary bins and splits hot bins into blocks of consecutive
readings:

1. An aggregate counts rows per bin; bins above ``hot_rows`` (at most
   ``total_rows / hot_rows``) are listed first, and without any the rest is left out.
2. Ordinary bins: one window partitioned by ``bin_id`` dedups repeated rows,
   numbers the readings and evaluates the features.
3. Hot bins are cut into time slices of about ``hot_rows`` rows.  A window per
   slice numbers its rows, which are written once for the steps below; a
   broadcast table of slice counts turns these into positions within the bin.  Positions are grouped into blocks of ``B`` rows,
   and each block borrows the ``lookback`` rows before it and the ``lookahead``
   rows after it ("halo" rows) so row-counted frames see their true neighbours.
   Running totals over a bin's whole history add a broadcast prefix per block.

No step holds more than about ``hot_rows`` rows of one bin in one task, and the
result equals the plain window exactly (the tests check both paths).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from binwise.session import run_folder

#: Readings of one bin above which it is processed in blocks.
DEFAULT_HOT_ROWS = 1_000_000

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


@dataclass
class SeqContext:
    """What feature code sees: the window and per-row position helpers."""

    w: WindowSpec
    carry: Sequence[str] = field(default_factory=tuple)

    @property
    def pos(self) -> Column:
        """1-based position of the reading within its bin."""
        return F.col("_seq_pos")

    @property
    def n(self) -> Column:
        """Number of (distinct) readings of the bin."""
        return F.col("_seq_n")

    def lag(self, c, k: int) -> Column:
        """Value ``k`` readings earlier; valid when ``pos > k``."""
        return F.lag(c, k).over(self.w)

    def first(self, c: str) -> Column:
        """Value at the bin's first reading (``c`` must be carried)."""
        return F.col(f"_seq_first_{c}")

    def trailing(self, fn, c, rows: int) -> Column:
        """``fn`` over the reading and up to ``rows - 1`` earlier ones."""
        return fn(c).over(self.w.rowsBetween(-(rows - 1), 0))

    def running(self, fn, c) -> Column:
        """``fn`` over the reading and all earlier ones at hand, at least ``lookback``; differences of two are exact."""
        return fn(c).over(self.w.rowsBetween(_UNB, 0))

    def ahead_sum(self, c, rows: int) -> Column:
        """Sum over the next ``rows`` readings; complete when ``pos + rows <= n``."""
        return F.sum(c).over(self.w.rowsBetween(1, rows))

    def _own(self, c: str) -> Column:
        return F.when(~F.col("_seq_halo"), F.col(c))

    def expanding_sum(self, c: str) -> Column:
        frame = self.w.rowsBetween(_UNB, 0)
        return F.col(f"_seq_presum_{c}") + F.coalesce(F.sum(self._own(c)).over(frame), F.lit(0))

    def expanding_count(self, c: str) -> Column:
        frame = self.w.rowsBetween(_UNB, 0)
        return F.col(f"_seq_precnt_{c}") + F.count(self._own(c)).over(frame)

    def expanding_max(self, c: str) -> Column:
        frame = self.w.rowsBetween(_UNB, 0)
        return F.greatest(F.col(f"_seq_premax_{c}"), F.max(self._own(c)).over(frame))

    def expanding_mean(self, c: str) -> Column:
        return F.try_divide(self.expanding_sum(c), self.expanding_count(c))

    def expanding_last(self, c: str) -> Column:
        """Last non-null value of ``c`` up to and including this reading."""
        frame = self.w.rowsBetween(_UNB, 0)
        return F.coalesce(F.last(self._own(c), ignorenulls=True).over(frame), F.col(f"_seq_prelast_{c}"))


Stages = Callable[[SeqContext], Sequence[dict]]


def _dedup(df: DataFrame, w: WindowSpec, dedup: str | None) -> DataFrame:
    """Drop rows repeated under one ``dedup`` key.  Copies sort next to each other."""
    if not dedup:
        return df
    same = F.coalesce(F.lag(dedup).over(w) == F.col(dedup), F.lit(False))
    return df.withColumn("_seq_dup", same).filter(~F.col("_seq_dup")).drop("_seq_dup")


def _apply(df: DataFrame, ctx: SeqContext, stages: Stages) -> DataFrame:
    for stage in stages(ctx):
        df = df.withColumns(dict(stage))
    return df


def _plain(df, key, order, dedup, carry, stages) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    whole = w.rowsBetween(_UNB, _UNF)
    d = _dedup(df, w, dedup)
    helpers = {"_seq_pos": F.row_number().over(w), "_seq_n": F.count(F.lit(1)).over(whole),
               "_seq_halo": F.lit(False)}
    for c in carry:
        dtype = df.schema[c].dataType
        helpers[f"_seq_first_{c}"] = F.first(c).over(whole)
        helpers[f"_seq_presum_{c}"] = F.lit(0).cast(dtype)
        helpers[f"_seq_precnt_{c}"] = F.lit(0).cast("long")
        helpers[f"_seq_premax_{c}"] = F.lit(None).cast(dtype)
        helpers[f"_seq_prelast_{c}"] = F.lit(None).cast(dtype)
    d = d.withColumns(helpers)
    return _apply(d, SeqContext(w, carry), stages)


def _blocked(df, hot, key, order, dedup, carry, stages, hot_rows, lookback, lookahead) -> DataFrame:
    ts0 = order[0]
    span = F.col("_seq_t1") - F.col("_seq_t0") + F.lit(1)
    frac = (F.unix_micros(F.col(ts0)) - F.col("_seq_t0")) / span
    chunk = F.least(F.col("_seq_nchunks") - 1, F.floor(frac * F.col("_seq_nchunks")).cast("long"))
    d = df.join(F.broadcast(hot), key).withColumn("_seq_chunk", chunk)
    wc = Window.partitionBy(key, "_seq_chunk").orderBy(*order)
    d = _dedup(d, wc, dedup).withColumn("_seq_lpos", F.row_number().over(wc))
    numbered = run_folder(df.sparkSession, "hot_bins")
    d.write.parquet(numbered)
    d = df.sparkSession.read.parquet(numbered)

    counts = d.groupBy(key, "_seq_chunk").agg(F.count(F.lit(1)).alias("_seq_ccnt"))
    wk = Window.partitionBy(key).orderBy("_seq_chunk")
    offsets = counts.select(
        key, "_seq_chunk",
        F.coalesce(F.sum("_seq_ccnt").over(wk.rowsBetween(_UNB, -1)), F.lit(0)).alias("_seq_off"),
        F.sum("_seq_ccnt").over(wk.rowsBetween(_UNB, _UNF)).alias("_seq_n"))
    block_rows = max(hot_rows, lookback, lookahead, 1)
    d = (d.join(F.broadcast(offsets), [key, "_seq_chunk"])
         .withColumn("_seq_pos", F.col("_seq_off") + F.col("_seq_lpos"))
         .withColumn("_seq_block", F.floor((F.col("_seq_pos") - 1) / block_rows).cast("long")))

    aggs = [F.count(F.lit(1)).alias("_b_rows")]
    for c in carry:
        aggs += [F.sum(c).alias(f"_b_sum_{c}"), F.count(c).alias(f"_b_cnt_{c}"),
                 F.max(c).alias(f"_b_max_{c}"), F.min_by(c, "_seq_pos").alias(f"_b_first_{c}"),
                 F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_seq_pos"))).alias(f"_b_last_{c}")]
    blocks = d.groupBy(key, "_seq_block").agg(*aggs)
    wb = Window.partitionBy(key).orderBy("_seq_block")
    before, whole = wb.rowsBetween(_UNB, -1), wb.rowsBetween(_UNB, _UNF)
    cols = [key, "_seq_block"]
    for c in carry:
        cols += [F.coalesce(F.sum(f"_b_sum_{c}").over(before), F.lit(0)).alias(f"_seq_presum_{c}"),
                 F.coalesce(F.sum(f"_b_cnt_{c}").over(before), F.lit(0)).alias(f"_seq_precnt_{c}"),
                 F.max(f"_b_max_{c}").over(before).alias(f"_seq_premax_{c}"),
                 F.last(f"_b_last_{c}", ignorenulls=True).over(before).alias(f"_seq_prelast_{c}"),
                 F.first(f"_b_first_{c}").over(whole).alias(f"_seq_first_{c}")]
    prefix = blocks.select(*cols)
    d = d.join(F.broadcast(prefix), [key, "_seq_block"])

    m = (F.col("_seq_pos") - 1) % block_rows
    blk = F.col("_seq_block")
    targets = F.array(
        F.struct(blk.alias("b"), F.lit(False).alias("h"), F.lit(True).alias("k")),
        F.struct((blk + 1).alias("b"), F.lit(True).alias("h"),
                 (m >= block_rows - lookback).alias("k") if lookback else F.lit(False).alias("k")),
        F.struct((blk - 1).alias("b"), F.lit(True).alias("h"),
                 ((m < lookahead) & (blk > 0)).alias("k") if lookahead else F.lit(False).alias("k")),
    )
    d = (d.withColumn("_seq_t", F.explode(F.filter(targets, lambda t: t["k"])))
         .withColumn("_seq_wblock", F.col("_seq_t.b"))
         .withColumn("_seq_halo", F.col("_seq_t.h"))
         .drop("_seq_t"))
    w = Window.partitionBy(key, "_seq_wblock").orderBy("_seq_pos")
    out = _apply(d, SeqContext(w, carry), stages)
    return out.filter(~F.col("_seq_halo"))


def over_bins(df: DataFrame, stages: Stages, *, key: str = "bin_id",
              order: Sequence[str] = ("timestamp", "reading_id"), dedup: str | None = "reading_id",
              carry: Sequence[str] = (), lookback: int = 0, lookahead: int = 0,
              hot_rows: int | None = DEFAULT_HOT_ROWS, sizes: DataFrame | None = None) -> DataFrame:
    """Evaluate row-counted window features per ``key`` in ``order``.

    ``stages(ctx)`` returns a list of ``{name: Column}`` dicts added in turn;
    ``lookback``/``lookahead`` are the widest row offsets the stages use, and
    ``carry`` names the columns whose first value or running totals they need.
    Rows repeated under one ``dedup`` key count once.  ``hot_rows=None`` uses a
    plain per-key window for every key.  Keys are counted in ``sizes``, if given: a
    table with the rows of ``df`` that is cheaper to read.
    """
    order = list(order)
    if hot_rows is None:
        res = _plain(df, key, order, dedup, carry, stages)
        return res.drop(*[c for c in res.columns if c.startswith("_seq_")])

    stats = (df if sizes is None else sizes).groupBy(key).agg(
        F.count(F.lit(1)).alias("_seq_raw"), F.min(F.unix_micros(F.col(order[0]))).alias("_seq_t0"),
        F.max(F.unix_micros(F.col(order[0]))).alias("_seq_t1"))
    hot = (stats.filter((F.col("_seq_raw") > hot_rows) & F.col(key).isNotNull())
           .withColumn("_seq_nchunks", F.ceil(F.col("_seq_raw") / hot_rows).cast("long"))
           .drop("_seq_raw"))
    # At most one row for every hot_rows rows.
    found = hot.collect()
    if not found:
        return over_bins(df, stages, key=key, order=order, dedup=dedup, carry=carry, hot_rows=None)
    is_hot = F.col(key).isin([r[key] for r in found])
    plain = _plain(df.filter(F.col(key).isNull() | ~is_hot), key, order, dedup, carry, stages)
    blocked = _blocked(df.filter(is_hot), df.sparkSession.createDataFrame(found, hot.schema), key, order, dedup, carry, stages,
                       hot_rows, lookback, lookahead)
    out_cols = [c for c in plain.columns if not c.startswith("_seq_")]
    return plain.select(*out_cols).unionByName(blocked.select(*out_cols))
