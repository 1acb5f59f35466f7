"""Relationships between user accounts: identity resolution by shared login, and creator lineage."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import aggregate, checkpoint, broadcast_if_small, union
from dimkeeper.operators.audit import (
    AUDIT_ORDER,
    ENTRY_KEY,
    extract_log_events,
    with_log_time,
)
from dimkeeper.operators.chains import find_roots, find_connected_components
from dimkeeper.operators.names import ENTITY_ID, NAME
from dimkeeper.queries.common import default_tables, open_data

_SCOPE = ["customer_id"]


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids that ever shared a login, so history can be tracked across re-created accounts.

    Returns one row per user. Login matching ignores surrounding spaces and ASCII case, and is transitive
    within a customer. The cluster id is the smallest user id in the cluster.
    """
    audit_log = open_data(spark, data_dir).read("audit_log")
    upserts = extract_log_events(audit_log, default_tables("user")).where(
        "kind = 'upsert'"
    )
    normalized_login = (
        f"translate(trim({NAME}), '{ascii_uppercase}', '{ascii_lowercase}') AS login"
    )
    logins = checkpoint(
        upserts.selectExpr(
            "customer_id", f"{ENTITY_ID} AS user_id", normalized_login
        ).distinct()
    )
    # Link each user to the smallest user id with the same login to avoid generating all pairwise edges.
    login_groups = aggregate(
        logins.where("login != ''"),
        ["customer_id", "login"],
        "min(user_id) AS b",
        "count(*) AS users",
    )
    edges = logins.join(
        broadcast_if_small(login_groups.where("users > 1")), ["customer_id", "login"]
    ).selectExpr("*", "user_id AS a")

    components = find_connected_components(edges, _SCOPE).selectExpr(
        "customer_id", "node AS user_id", "smallest AS cluster_id"
    )
    components = checkpoint(components)
    cluster_sizes = broadcast_if_small(
        aggregate(components, ["customer_id", "cluster_id"], "count(*) + 1 AS members")
    )
    users = aggregate(
        union(
            components,
            logins.selectExpr("customer_id", "user_id", "user_id AS cluster_id"),
        ),
        ["customer_id", "user_id"],
        "min(cluster_id) AS cluster_id",
    )
    return users.join(cluster_sizes, ["customer_id", "cluster_id"], "left").selectExpr(
        "customer_id", "user_id", "cluster_id", "coalesce(members, 1) AS cluster_size"
    )


def user_creator_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each user's chain of creators back to its root account, as far as the audit log allows.

    Returns one row per user whose first audit entry is its creation. ``root_id`` and ``depth`` are null
    when the creator chain contains a cycle.
    """
    audit_log = open_data(spark, data_dir).read("audit_log")
    entries = audit_log.selectExpr(
        *ENTRY_KEY,
        "changed_at",
        "changed_by",
        "IF(entity_type = 'USER', entity_id, NULL) AS node",
        "action = 'CREATE' AS creates",
    )
    first_entries = aggregate(
        with_log_time(entries, audit_log).where("node IS NOT NULL"),
        ["customer_id", "node"],
        f"min_by(struct(creates, changed_by), {AUDIT_ORDER}) AS entry",
    )
    created_users = checkpoint(
        first_entries.where("entry.creates").selectExpr(
            *_SCOPE, "node", "entry.changed_by AS target"
        )
    )
    roots = find_roots(created_users.where("target IS NOT NULL"), _SCOPE)
    return created_users.join(roots, [*_SCOPE, "node"], "left").selectExpr(
        "customer_id",
        "node AS user_id",
        "target AS creator_id",
        "IF(target IS NULL, node, root) AS root_id",
        "IF(target IS NULL, 0, depth) AS depth",
    )
