"""Decision rules as Column expressions: priority, risk tier, action, urgency.

``cur`` is the current fill clipped to 0..100, ``pred`` the 6-step fill
forecast and ``prob`` the overflow probability in percent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, col_, round_half_up

#: Risk tiers, worst first.
TIERS = ["EMERGENCY", "CRITICAL", "HIGH", "MEDIUM", "LOW"]

#: Batch wording of the recommended action per tier (CRITICAL depends on hours to full).
BATCH_ACTIONS = {
    "EMERGENCY": "COLLECT NOW",
    "CRITICAL_SOON": "COLLECT WITHIN 2 HOURS",
    "CRITICAL_LATER": "PRIORITY COLLECTION",
    "HIGH": "SCHEDULE NEXT ROUTE",
    "MEDIUM": "MONITOR",
    "LOW": "ROUTINE COLLECTION",
}

#: Live wording of the recommended action per tier.
LIVE_ACTIONS = {
    "EMERGENCY": "IMMEDIATE DISPATCH",
    "CRITICAL": "SCHEDULE URGENT PICKUP",
    "HIGH": "ROUTE OPTIMIZATION CANDIDATE",
    "MEDIUM": "ON-THE-WAY CANDIDATE",
    "LOW": "MONITOR",
}

#: Sort rank of tiers when assigning bins to trucks.  The original ordering
#: lists no CRITICAL entry, so CRITICAL bins sort after LOW ones.
ROUTING_TIER_RANK = {"EMERGENCY": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3, "CRITICAL": 4}

#: Hours-to-full value meaning "never fills".
NEVER_HOURS = 999.0


def overflow_probability_pct(pred) -> Column:
    """Stand-in overflow probability in percent: 100 * clip((pred - 80) / 30, 0, 1)."""
    return F.lit(100.0) * clip((col_(pred) - 80.0) / 30.0, 0.0, 1.0)


def priority_score(pred, prob, cur, variant: str = "batch", floor_forecast: bool = True) -> Column:
    """0..100 collection priority, rounded half up to 2 places.

    batch: 0.40*clip(pred,0,100) + 0.35*prob + 0.15*cur + 10*clip(pred-cur,0,30)/30,
    plus 5 when pred >= 100.  live: pred is first clipped to 0..100 (so growth is
    too) and the bonus also applies when cur >= 100.  ``floor_forecast=False``
    caps the forecast term at 100 without raising negative forecasts to 0, as
    the per-bin planning rules state it.
    """
    pred, prob, cur = col_(pred), col_(prob), col_(cur)
    if variant == "live":
        pred = clip(pred, 0.0, 100.0)
        bonus = F.when((pred >= 100) | (cur >= 100), 5.0).otherwise(0.0)
    elif variant == "batch":
        bonus = F.when(pred >= 100, 5.0).otherwise(0.0)
    else:
        raise ValueError(f"unknown variant {variant!r}")
    capped = clip(pred, 0.0 if floor_forecast else None, 100.0)
    raw = (F.lit(0.40) * capped + F.lit(0.35) * prob + F.lit(0.15) * cur
           + F.lit(10.0) * clip(pred - cur, 0.0, 30.0) / 30.0 + bonus)
    return round_half_up(clip(raw, 0.0, 100.0), 2)


def risk_tier(cur, pred, prob, critical_prob: float = 62.0) -> Column:
    """Five-level tier; the first matching rule wins and bounds include equality."""
    cur, pred, prob = col_(cur), col_(pred), col_(prob)
    return (F.when((cur >= 100) | (pred >= 100) | (prob >= 85), "EMERGENCY")
            .when((pred >= 90) | (prob >= critical_prob) | (cur >= 90), "CRITICAL")
            .when((pred >= 75) | (prob >= 40) | (cur >= 75), "HIGH")
            .when((pred >= 50) | (cur >= 50), "MEDIUM")
            .otherwise("LOW"))


def hours_to_full(cur, pred) -> Column:
    """Batch hours until full: 0 when full, remaining / ((pred-cur)/6) capped at 999, else 999."""
    cur, pred = col_(cur), col_(pred)
    rate = (pred - cur) / 6.0
    remaining = F.greatest(F.lit(0.0), F.lit(100.0) - cur)
    return (F.when(cur >= 100, 0.0)
            .when(rate > 0, F.least(remaining / rate, F.lit(NEVER_HOURS)))
            .otherwise(NEVER_HOURS))


def batch_action(tier, hours) -> Column:
    tier, hours = col_(tier), col_(hours)
    return (F.when(tier == "EMERGENCY", BATCH_ACTIONS["EMERGENCY"])
            .when((tier == "CRITICAL") & (hours <= 6), BATCH_ACTIONS["CRITICAL_SOON"])
            .when(tier == "CRITICAL", BATCH_ACTIONS["CRITICAL_LATER"])
            .when(tier == "HIGH", BATCH_ACTIONS["HIGH"])
            .when(tier == "MEDIUM", BATCH_ACTIONS["MEDIUM"])
            .otherwise(BATCH_ACTIONS["LOW"]))


def live_action(tier) -> Column:
    tier = col_(tier)
    out = F.when(tier == "EMERGENCY", LIVE_ACTIONS["EMERGENCY"])
    for name in ("CRITICAL", "HIGH", "MEDIUM"):
        out = out.when(tier == name, LIVE_ACTIONS[name])
    return out.otherwise(LIVE_ACTIONS["LOW"])


def urgency_score(score, prob, cur, pred) -> Column:
    """0..1 routing urgency: 0.40*score/100 + 0.30*prob/100 + 0.15*cur/100 + 0.15*min(pred,110)/110."""
    return (F.lit(0.40) * col_(score) / 100.0 + F.lit(0.30) * col_(prob) / 100.0
            + F.lit(0.15) * col_(cur) / 100.0
            + F.lit(0.15) * F.least(col_(pred), F.lit(110.0)) / 110.0)


def routing_tier_rank(tier, order: dict | None = None) -> Column:
    order = order or ROUTING_TIER_RANK
    tier = col_(tier)
    out = None
    for name, rank in order.items():
        out = (F.when(tier == name, rank) if out is None else out.when(tier == name, rank))
    return out.otherwise(len(order))


def selection_score(score, prob, cur, pred) -> Column:
    """Score used to cap a depot's candidate list: 0.45*score + 0.30*prob + 0.15*cur + 0.10*pred."""
    return (F.lit(0.45) * col_(score) + F.lit(0.30) * col_(prob)
            + F.lit(0.15) * col_(cur) + F.lit(0.10) * col_(pred))
