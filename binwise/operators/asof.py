"""As-of lookups along each bin's timeline, without pairing every row with every earlier row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.operators.sequence import DEFAULT_HOT_ROWS, over_bins

def latest_before(probes: DataFrame, values: DataFrame, key: str, time: str, tie: str,
                  probe_kind_first: bool = False, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """For every probe row, the ``tie`` id of the latest value row at or before it.

    ``probes`` and ``values`` both carry ``key``, ``time`` and ``tie``; probes are
    ordered after values of the same instant unless ``probe_kind_first``.  The
    rows are merged into one timeline per key ordered by (time, kind, id), so the
    latest value row before a probe is the last value row seen: its id is the
    answer (column ``latest_tie``, null when none) and the caller joins it back.
    """
    pk, vk = (0, 1) if probe_kind_first else (1, 0)
    p = probes.select(key, time, tie, F.lit(pk).alias("_kind"), F.lit(None).cast("long").alias("_vtie"),
                      F.lit(True).alias("_probe"))
    v = values.select(key, time, tie, F.lit(vk).alias("_kind"), F.col(tie).cast("long").alias("_vtie"),
                      F.lit(False).alias("_probe"))
    timeline = p.unionByName(v)

    def stages(ctx):
        # In (time, kind, id) order the latest value row is simply the last one seen.
        return [{"latest_tie": ctx.expanding_last("_vtie")}]

    out = over_bins(timeline, stages, key=key, order=(time, "_kind", tie), dedup=None, carry=("_vtie",),
                    hot_rows=hot_rows).filter(F.col("_probe"))
    return out.select(key, time, tie, "latest_tie")


def latest_before_ordered(events: DataFrame, is_value, key: str, time: str, tie: str,
                          hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Within one event log ordered by (time, tie): the latest earlier-or-same value row per row.

    Adds ``latest_tie``: the id of the last row (in order, up to and including
    this one) for which ``is_value`` holds.
    """
    e = events.withColumn("_vtie", F.when(is_value, F.col(tie).cast("long")))

    def stages(ctx):
        return [{"latest_tie": ctx.expanding_last("_vtie")}]

    out = over_bins(e, stages, key=key, order=(time, tie), dedup=None, carry=("_vtie",), hot_rows=hot_rows)
    return out.drop("_vtie")
