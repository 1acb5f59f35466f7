"""A least-squares forecast of each customer's daily change volume."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate
from dimkeeper.functions.times import utc_day
from dimkeeper.operators.audit import deduplicate_entries

_SATURDAY = 5


def forecast_daily_volume(
    audit_log: DataFrame, start_date: date, training_days: int, horizon: int
) -> DataFrame:
    """Fit ``count = a + b * day + c * weekend`` per customer and forecast the next ``horizon`` days.

    All customers share one design matrix X, so each forecast is a fixed linear combination of the three
    sums in X'y. These are plain aggregates over the entries, so empty days need no zero-filling.
    """
    days = [
        start_date + timedelta(day_index)
        for day_index in range(training_days + horizon)
    ]
    design_matrix = np.array(
        [
            [1, day_index, day.weekday() >= _SATURDAY]
            for day_index, day in enumerate(days)
        ],
        dtype=object,
    )
    training_matrix = design_matrix[:training_days].astype(int).astype(object)
    # Invert X'X using its integer adjugate and determinant, so only the final division is inexact.
    gram = training_matrix.T @ training_matrix
    adjugate = np.array(
        [np.cross(gram[(row + 1) % 3], gram[(row + 2) % 3]) for row in range(3)]
    )
    determinant = gram[0] @ adjugate[0]
    if determinant == 0:
        raise ValueError(
            "training needs at least three days, with a weekday and a weekend day among them"
        )

    start, end = (
        f"TIMESTAMP '{day}T00:00:00Z'" for day in (start_date, days[training_days])
    )
    in_training_period = f"changed_at >= {start} AND changed_at < {end}"
    sums = aggregate(
        deduplicate_entries(
            audit_log.where(in_training_period), f"{utc_day('changed_at')} AS day"
        ),
        ["customer_id"],
        "count(*) AS training_changes",
        f"sum(datediff(day, DATE '{start_date}')) AS by_day",
        f"count_if(weekday(day) >= {_SATURDAY}) AS on_weekends",
    )
    scaled_forecasts = ", ".join(
        f"DATE '{day}', double({a}BD * training_changes + {b}BD * by_day + {c}BD * on_weekends)"
        for day, (a, b, c) in zip(
            days[training_days:], design_matrix[training_days:] @ adjugate, strict=True
        )
    )
    return sums.selectExpr(
        "*", f"stack({horizon}, {scaled_forecasts}) AS (day, scaled)"
    ).selectExpr(
        "customer_id",
        "day",
        f"greatest(scaled / {determinant}, 0D) AS forecast",
        "training_changes",
    )
