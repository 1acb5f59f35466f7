"""Test estimates against exact results and the actor model against injected anomalies."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from random import Random

import numpy as np
import pytest

from dimkeeper.queries import estimates
from tests.builders import NOON, DataFolderBuilder, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def traffic(tmp_path_factory):
    """Build an audit log with a few hot keys, duplicates, nulls and a cardinality above every sketch's capacity."""
    rng, recording = Random(1), DataFolderBuilder()
    for change_id in range(120_000):
        entity_id = rng.choice(
            [None, int(rng.paretovariate(0.6)), *[rng.randrange(10**6)] * 8]
        )
        minute = rng.choice(
            [
                None,
                *[-rng.randrange(12 * MINUTES_PER_DAY)] * 9,
                -rng.randrange(80 * MINUTES_PER_DAY),
            ]
        )
        columns = {
            "entity_id": entity_id,
            "entity_type": rng.choice(["USER", "USER", "odd type "]),
        }
        customer_id = rng.choice([1, 1, 2, -3])
        for _ in range(rng.choice([1] * 9 + [2])):
            recording.audit(change_id, minute, (customer_id, 1), **columns)
    recording.audit(0, -64 * MINUTES_PER_DAY, (4, 1), entity_id=None)
    return recording.tables["audit_log"], recording.write(
        tmp_path_factory.mktemp("traffic")
    )


def test_distinct_entity_counts_are_within_five_percent(spark, traffic):
    rows, folder = traffic
    daily_entities = defaultdict(set)
    for row in rows:
        if row["changed_at"] and row["entity_id"] is not None:
            daily_entities[row["entity_type"], row["changed_at"].date()].add(
                (row["customer_id"], row["entity_id"])
            )

    estimated = collect_sorted_rows(estimates.approx_changed_entities(spark, folder))
    assert [row[:2] for row in estimated] == sorted(daily_entities)
    for entity_type, day, daily_count, weekly_count in estimated:
        weekly_entities = set().union(
            *(
                daily_entities[entity_type, day - timedelta(days_ago)]
                for days_ago in range(7)
            )
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(daily_entities[entity_type, day]), len(weekly_entities)),
            rel=0.05,
            abs=3,
        )


def test_hot_entities_include_all_heavy_hitters_and_no_infrequent_entities(
    spark, traffic
):
    rows, folder = traffic
    counts = Counter(
        (row["customer_id"], row["entity_type"], row["entity_id"])
        for row in rows
        if row["entity_id"] is not None
    )
    total = counts.total()
    reported = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_hot_entities(spark, folder))
    }

    assert {
        entity
        for entity, change_count in counts.items()
        if change_count >= 0.001 * total
    } <= set(reported)
    for entity, (change_count, total_rows) in reported.items():
        assert total_rows == total
        assert counts[entity] >= 0.0005 * total >= abs(change_count - counts[entity])


def test_forecast_matches_least_squares_fit(cluster_like, traffic):
    rows, folder = traffic
    days = [estimates.TRAINING_START + timedelta(day_index) for day_index in range(63)]
    design_matrix = np.array(
        [[1, day_index, day.weekday() > 4] for day_index, day in enumerate(days)], float
    )
    entries = {
        (row["customer_id"], row["change_id"], row["changed_at"].date())
        for row in rows
        if row["changed_at"]
    }
    volume = Counter((customer_id, day) for customer_id, _, day in entries)
    expected = []
    for customer_id in (-3, 1, 2, 4):
        observed = [volume[customer_id, day] for day in days[:56]]
        predicted = (
            design_matrix[56:] @ np.linalg.lstsq(design_matrix[:56], observed)[0]
        )
        expected += [
            (
                customer_id,
                day,
                pytest.approx(max(value, 0), abs=1e-9, rel=0),
                sum(observed),
            )
            for day, value in zip(days[56:], predicted)
        ]
    assert (
        collect_sorted_rows(estimates.change_volume_forecast(cluster_like, folder))
        == expected
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = Random(2)
    recording = DataFolderBuilder().cycle()
    lags = sorted(int(rng.lognormvariate(9, 2)) - 500 for _ in range(40_000))
    entries = [
        {"changedAt": (NOON - timedelta(milliseconds=lag)).isoformat()}
        for lag in rng.sample(lags, len(lags))
    ]
    for start in range(0, len(entries), 800):
        recording.changes(
            1, 2, *entries[start : start + 800], None, {"changedAt": "soon"}
        )
    recording.cycle().changes(1, 2, *entries[:5]).changes(2, 3, status=500)

    ((day, entry_count, *percentiles, max_lag),) = collect_sorted_rows(
        estimates.approx_capture_lag(spark, recording.write(tmp_path))
    )
    assert (day, entry_count, max_lag) == (NOON.date(), len(lags), lags[-1])
    for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
        tolerance = 1 + 0.005 * len(lags)
        assert lag in lags
        assert (
            bisect_left(lags, lag) + 1 - tolerance
            <= quantile * len(lags)
            <= bisect_right(lags, lag) + tolerance
        )


def test_flags_injected_anomalies_with_high_precision_and_recall(spark, tmp_path):
    rng = Random(3)
    recording = DataFolderBuilder()
    change_ids = count()

    def add_activity(actor, day, num_changes, start_hour, **overrides):
        for _ in range(num_changes):
            minute = (
                day * MINUTES_PER_DAY + (start_hour - 12) * 60 + rng.randrange(8 * 60)
            )
            action = rng.choice(["UPDATE"] * 30 + ["DELETE"])
            defaults = {"entity_type": rng.choice(["USER", "RULE"]), "action": action}
            recording.audit(
                next(change_ids), minute, changed_by=actor, **(defaults | overrides)
            )

    expected_reasons = {}
    for actor in range(30):
        # Half of the actors work nights and some have ten times the volume of others; neither is an anomaly.
        shift_start = actor % 2 * 12
        volume = 8 + 3 * actor
        for day in range(30):
            add_activity(actor, day, int(volume * rng.uniform(0.6, 1.4)), shift_start)
        expected_reasons[actor] = reason = ("volume", "hours", "mix")[actor % 3]
        anomaly_overrides = (
            {"entity_type": "WORKSPACE", "action": "DELETE"} if reason == "mix" else {}
        )
        start_hour = 12 - shift_start if reason == "hours" else shift_start
        add_activity(
            actor,
            30,
            volume * (15 if reason == "volume" else 1),
            start_hour,
            **anomaly_overrides,
        )
    recording.audit(next(change_ids), None, changed_by=1).audit(
        next(change_ids), changed_by=None
    )
    recording.audit(next(change_ids), changed_by=99)

    scores_df = estimates.unusual_actor_model(spark, recording.write(tmp_path))
    flagged = collect_sorted_rows(
        scores_df.where("is_unusual"), "changed_by", "day", "main_reason"
    )
    true_positives = [
        actor
        for actor, day, reason in flagged
        if day == NOON.date() + timedelta(30) and reason == expected_reasons[actor]
    ]
    assert scores_df.where("score >= 0").count() == 30 * 31 + 1
    assert len(true_positives) >= 0.9 * len(expected_reasons)
    assert len(true_positives) >= 0.9 * len(flagged)


@pytest.mark.parametrize(
    "estimate",
    [
        estimates.approx_changed_entities,
        estimates.approx_capture_lag,
        estimates.approx_hot_entities,
        estimates.change_volume_forecast,
        estimates.unusual_actor_model,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, estimate):
    assert estimate(spark, DataFolderBuilder().write(tmp_path)).collect() == []
