"""Estimates and models for capacity planning and monitoring, built on sketches and small aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import aggregate
from dimkeeper.functions.times import millis_between, utc_day
from dimkeeper.operators.actor_model import score_actor_days
from dimkeeper.operators.events import unnest
from dimkeeper.operators.forecast import forecast_daily_volume
from dimkeeper.operators.names import with_entity_name
from dimkeeper.queries.common import open_data, stream_cycles

TRAINING_START = date(2026, 1, 5)
HEAVY_HITTER_SHARE = 0.001

# 2**14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# A frequent-items sketch of this size has a count error below 0.02% of all rows.
_TRACKED_ENTITIES = 20_000
_SKETCH_GROUPS = 256


def approx_changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct entities of each type change per day and per trailing week.

    Returns one row per entity type and UTC day with a change, across all customers.
    """
    audit_log = (
        open_data(spark, data_dir)
        .read("audit_log")
        .where("entity_id IS NOT NULL AND changed_at IS NOT NULL")
    )
    daily_sketches = aggregate(
        audit_log,
        ["entity_type", f"{utc_day('changed_at')} AS changed_on"],
        f"hll_sketch_agg(xxhash64(customer_id, entity_id), {_DISTINCT_SKETCH_BITS}) AS sketch",
    )
    # Scan the log once, then reuse each daily sketch in the seven trailing windows that include that day.
    return aggregate(
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        ["entity_type", "date_add(changed_on, age) AS day"],
        "max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_entities",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS week_entities",
    ).where("day_entities IS NOT NULL")


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a change at the source and its ingestion.

    Returns one row per UTC ingestion day. The count and maximum are exact. Lag can be negative when the
    source clock is ahead.
    """
    pages = stream_cycles(
        open_data(spark, data_dir), fields=["changed_at"]
    ).accepted_changes()
    lags = (
        unnest(pages, "entries", ["fetched_at"])
        .where("changed_at IS NOT NULL")
        .selectExpr(
            f"{utc_day('fetched_at')} AS day",
            f"{millis_between('changed_at', 'fetched_at')} AS lag_ms",
        )
    )
    return aggregate(
        lags,
        ["day"],
        "count(*) AS entries",
        f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {_RANK_ACCURACY}) AS ranks",
        "max(lag_ms) AS max_ms",
    ).selectExpr(
        "day",
        "entries",
        "ranks[0] AS p50_ms",
        "ranks[1] AS p95_ms",
        "ranks[2] AS p99_ms",
        "max_ms",
    )


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: entities that each account for roughly 0.1% or more of all audit entries.

    Only fixed-size sketches are shuffled, never entity rows. The sketches are merged in two stages.
    """
    audit_log = (
        open_data(spark, data_dir).read("audit_log").where("entity_id IS NOT NULL")
    )
    partial_sketches = aggregate(
        audit_log.selectExpr(
            "*", f"pmod(spark_partition_id(), {_SKETCH_GROUPS}) AS part"
        ),
        ["part"],
        f"approx_top_k_accumulate(concat_ws(' ', customer_id, entity_id, entity_type), {_TRACKED_ENTITIES}) AS sketch",
        "count(*) AS held",
    )
    # Group by a constant so an empty log yields no rows; combining zero sketches would raise an error.
    combined_sketch = aggregate(
        partial_sketches,
        ["true"],
        f"approx_top_k_combine(sketch, {_TRACKED_ENTITIES}) AS sketch",
        "sum(held) AS total_rows",
    )
    # Set the threshold to 75% of the target share to allow for sketch error in either direction.
    min_share = 0.75 * HEAVY_HITTER_SHARE
    return (
        combined_sketch.selectExpr(
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) AS (entity, changes)",
        )
        .where(f"changes >= {min_share} * total_rows")
        .selectExpr("*", "split(entity, ' ', 3) AS parts")
        .selectExpr(
            "bigint(parts[0]) AS customer_id",
            "parts[2] AS entity_type",
            "bigint(parts[1]) AS entity_id",
            "changes",
            "total_rows",
        )
    )


def change_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = TRAINING_START
) -> DataFrame:
    """Fit each customer's trend and weekend effect on eight weeks of changes, and forecast the next week.

    Returns seven rows per customer with a change in the 56 days from ``first_day``. Negative forecasts
    are clipped to 0.
    """
    return forecast_daily_volume(
        open_data(spark, data_dir).read("audit_log"),
        first_day,
        training_days=56,
        horizon=7,
    )


def unusual_actor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores against each actor's baseline hours, volume and mix of changes.

    Returns one row per actor and active day. See ``operators.actor_model`` for the score definitions.
    """
    data = open_data(spark, data_dir)
    daily_scores = score_actor_days(data.read("audit_log"))
    return with_entity_name(
        daily_scores, data.read("stored_entities"), "user", "changed_by", "actor"
    )
