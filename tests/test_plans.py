"""Test the physical plan properties required to scale to large datasets."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from dimkeeper.frames import broadcast_if_small
from dimkeeper.queries import QUERIES
from dimkeeper.session import BROADCAST_BYTES, shared_folder
from tests.builders import DataFolderBuilder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def create_configured_session(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, plan_of):
    plan = plan_of(QUERIES["change_volume_forecast"](spark, sample_data))
    assert "GreaterThanOrEqual(changed_at" in plan and "payload" not in plan


def test_top_tools_limit_is_applied_before_shuffle(spark, sample_data, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        QUERIES["top_tools_per_customer"](spark, sample_data)
    )


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(1, True), (1000, False)])
def test_broadcast_join_depends_on_measured_size(
    spark, plan_of, name_length, is_broadcast
):
    session = create_configured_session(spark, {BROADCAST_BYTES.key: "10000"})
    names_df = session.range(100).selectExpr(
        "id", f"repeat('x', {name_length}) AS name"
    )
    assert (
        "BroadcastHashJoin"
        in plan_of(session.range(10**9).join(broadcast_if_small(names_df), "id"))
    ) == is_broadcast


def test_call_lookup_uses_skew_join_when_dimension_cannot_be_broadcast(
    spark, tmp_path, plan_of
):
    builder = DataFolderBuilder().add(
        "stored_entities", dimension="user", customer_id=1, entity_id=0, name="busy"
    )
    for call_id in range(30_000):
        builder.add(
            "gateway_calls",
            call_id=call_id,
            customer_id=1,
            tenant_id=1,
            user_id=call_id * (call_id % 3),
        )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    enriched_df = QUERIES["call_dimension_lookup"](
        create_configured_session(spark, conf), builder.write(tmp_path)
    )
    assert sum(row["user_name"] == "busy" for row in enriched_df.collect()) == 10_000
    assert "skew=true" in plan_of(enriched_df)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
