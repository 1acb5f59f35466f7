"""Score each actor's daily activity for anomalies against that actor's baseline.

A baseline covers three features: changes per active day, time of day and type of change. It is
computed leave-one-out from the actor's *other* days, so a spike cannot inflate its own baseline.
Days are weighted equally, because a long session says no more about typical hours than a short one.
Baselines are smoothed towards the global average, which gives new actors a sensible prior.

The log is first aggregated to counts per actor and day. All window functions run over those counts,
so window size is bounded by the number of days rather than by an actor's event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.declarations import payload_schema
from dimkeeper.frames import aggregate, checkpoint_with_metrics, broadcast_if_small
from dimkeeper.functions.times import utc_day, utc_hour_of_day
from dimkeeper.operators.audit import deduplicate_entries, with_payload
from dimkeeper.operators.events import is_delete_expr

ANOMALY_THRESHOLD = 3.5

_HOURS_PER_BAND = 4
# Weight of the global prior in each actor's baseline, in days.
_PRIOR_DAYS = 3
# Divergence is halved at this many changes per day, since two or three changes are too small a sample.
_EVIDENCE_CHANGES = 5
_MIN_VOLUME_SPREAD = 0.25

_ACTOR_DAY_KEY = ["customer_id", "changed_by", "day"]
_BY_ACTOR = "PARTITION BY customer_id, changed_by"


def score_actor_days(
    audit_log: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return anomaly scores, with one row per actor and active UTC day.

    ``volume_score`` is how many standard deviations the day's volume is above ``usual_changes``, on a log scale.
    ``hours_score`` and ``mix_score`` are the divergence, in bits, of the day's hour and change type
    distributions from the baseline. ``score`` is the Euclidean norm of the three, ``main_reason``
    names the largest, and ``is_unusual`` flags scores at or above ``threshold``.
    """
    actor_days, volume_stats = checkpoint_with_metrics(
        _with_divergences(_count_feature_values(audit_log)).selectExpr(
            "*", "ln(changes) AS size"
        ),
        mean="coalesce(avg(size), 0)",
        square="coalesce(avg(size * size), 0)",
    )
    baselines = actor_days.selectExpr(
        "*",
        f"{_smoothed_leave_one_out_mean('size', volume_stats['mean'])} AS usual",
        f"{_smoothed_leave_one_out_mean('size * size', volume_stats['square'])} AS usual_square",
    )
    stddev_expr = (
        f"sqrt(greatest(usual_square - usual * usual, {_MIN_VOLUME_SPREAD**2}D))"
    )
    return baselines.selectExpr(
        *_ACTOR_DAY_KEY,
        "changes",
        "exp(usual) AS usual_changes",
        f"greatest(size - usual, 0D) / {stddev_expr} AS volume_score",
        "hours_score",
        "mix_score",
    ).selectExpr(
        "*",
        "hypot(volume_score, hypot(hours_score, mix_score)) AS score",
        """CASE greatest(volume_score, hours_score, mix_score)
            WHEN volume_score THEN 'volume' WHEN hours_score THEN 'hours' ELSE 'mix'
        END AS main_reason""",
        f"score >= {threshold} AS is_unusual",
    )


def _smoothed_leave_one_out_mean(value_expr: str, prior_mean: float) -> str:
    """Return SQL for the mean of ``value_expr`` over an actor's other days, smoothed towards ``prior_mean``."""
    other_days_sum = f"sum({value_expr}) OVER ({_BY_ACTOR}) - {value_expr}"
    return f"({other_days_sum} + {_PRIOR_DAYS * prior_mean}D) / (count(*) OVER ({_BY_ACTOR}) - 1 + {_PRIOR_DAYS})"


def _count_feature_values(audit_log: DataFrame) -> DataFrame:
    """Count the occurrences of each ``value`` of each feature (``trait``) per actor and day."""
    change_type_expr = f"IF({is_delete_expr('action', 'payload')}, 'removal', 'write')"
    entries = deduplicate_entries(
        with_payload(
            audit_log.where("changed_by IS NOT NULL AND changed_at IS NOT NULL"),
            payload_schema([]),
        ),
        "changed_by",
        f"{utc_day('changed_at')} AS day",
        f"string({utc_hour_of_day('changed_at')} DIV {_HOURS_PER_BAND}) AS hours",
        f"concat_ws(' ', entity_type, {change_type_expr}) AS mix",
    )
    features = entries.selectExpr(
        *_ACTOR_DAY_KEY, "stack(2, 'hours', hours, 'mix', mix) AS (trait, value)"
    )
    return aggregate(features, features.columns, "count(*) AS seen")


def _with_divergences(counts: DataFrame) -> DataFrame:
    """Compute ``changes``, ``hours_score`` and ``mix_score`` per actor and day."""
    counts, totals = checkpoint_with_metrics(
        counts, changes="coalesce(sum(IF(trait = 'hours', seen, 0)), 1)"
    )
    prior = broadcast_if_small(
        aggregate(
            counts,
            ["trait", "value"],
            f"sum(seen) / {totals['changes']} AS common_share",
        )
    )
    frequencies = (
        counts.join(prior, ["trait", "value"])
        .repartition("customer_id", "changed_by")
        .selectExpr(
            "*",
            f"sum(seen) OVER ({_BY_ACTOR}, trait, day) AS changes",
            f"dense_rank() OVER ({_BY_ACTOR} ORDER BY day) AS nth_day",
        )
        .selectExpr(
            "*",
            "seen / changes AS share",
            f"sum(seen / changes) OVER ({_BY_ACTOR}, trait, value) AS all_shares",
            f"max(nth_day) OVER ({_BY_ACTOR}) AS active_days",
        )
    )
    baseline_expr = f"(all_shares - share + {_PRIOR_DAYS} * common_share) / (active_days - 1 + {_PRIOR_DAYS})"
    kl_term = (
        f"seen * log2(share / ({baseline_expr})) / (changes + {_EVIDENCE_CHANGES})"
    )
    return aggregate(
        frequencies,
        [*_ACTOR_DAY_KEY, "changes"],
        *(
            f"greatest(sum({kl_term}) FILTER (WHERE trait = '{name}'), 0D) AS {name}_score"
            for name in ("hours", "mix")
        ),
    )
