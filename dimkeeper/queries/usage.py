"""Usage queries that join gateway call facts to the reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import aggregate, checkpoint, broadcast_if_small, union
from dimkeeper.functions.times import utc_day
from dimkeeper.operators.audit import replay_changes
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.events import list_changes, stream_changes
from dimkeeper.operators.merge import merge
from dimkeeper.operators.names import (
    ENTITY_ID,
    NAME,
    catalogue_with_parents,
    with_entity_name,
    with_name_by_dimension,
    with_tenant_name,
)
from dimkeeper.operators.ordered import FIRST_ORDINAL, latest, with_running
from dimkeeper.operators.pages import PAIR
from dimkeeper.queries.common import default_tables, read_accepted_lists, open_data
from dimkeeper.sources.data_folder import DataFolder

TOP_TOOLS = 5

_RULE_DIMENSION = (
    "IF(model_id IS NULL, 'mcp_access_rule', 'llm_access_rule') AS dimension"
)
_IS_RULE = "dimension IN ('llm_access_rule', 'mcp_access_rule')"
_USER_KEY = ["customer_id", "user_id"]


def call_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each call with dimension names, including the model's provider and the tool's server.

    Returns one row per call. Calls with a model use an LLM access rule; all others use an MCP access rule.
    Unknown ids resolve to null names.
    """
    data = open_data(spark, data_dir)
    entities = data.read("stored_entities")
    catalogue = data.catalogue()
    models = catalogue_with_parents(catalogue, "model").selectExpr(
        "entity_id AS model_id", "name AS model_name", "parent_name AS provider_name"
    )
    calls = _calls(
        data,
        *PAIR,
        "user_id",
        "workspace_id",
        "model_id",
        "mcp_tool_id",
        "access_rule_id",
    )
    calls = with_entity_name(calls, entities, "user", "user_id", "user")
    calls = with_entity_name(calls, entities, "workspace", "workspace_id", "workspace")
    rules = entities.where(_IS_RULE)
    calls = with_name_by_dimension(
        calls.selectExpr("*", _RULE_DIMENSION), rules, "access_rule_id", "rule"
    )
    calls = with_tenant_name(calls, data.read("stored_tenants"))
    column_prefixes = (
        "tenant",
        "user",
        "workspace",
        "rule",
        "model",
        "provider",
        "tool",
        "server",
    )
    return (
        calls.join(models, "model_id", "left")
        .join(_tool_lookup(catalogue), "mcp_tool_id", "left")
        .select("call_id", *(f"{prefix}_name" for prefix in column_prefixes))
    )


def sync_then_resolve_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved call references before and after applying incoming reference table changes.

    Returns one row per customer and referenced table. ``missing_ids`` counts the distinct ids that
    still have no matching row.
    """
    data = open_data(spark, data_dir)
    stream_tables = default_tables("user", "workspace")
    list_tables = default_tables("tenant", "model", "mcp_tool")
    cycles = Cycles(data.landed(), stream_tables=stream_tables, list_tables=list_tables)
    changes = union(
        list_changes(read_accepted_lists(data, cycles), list_tables),
        stream_changes(cycles.accepted_changes()),
    )
    # Rows are never hard-deleted, so a key exists after the merge if it was already stored or has an upsert.
    rows = union(
        data.stored_rows(stream_tables),
        data.stored_rows(list_tables),
        changes.where("attrs IS NOT NULL"),
    )
    dimension_keys = aggregate(
        rows,
        ["dimension", "coalesce(customer_id, 0) AS owner", f"{ENTITY_ID} AS entity_id"],
        "bool_or(ordinal IS NULL) AS was_stored",
    )
    tables = [*stream_tables, *list_tables]
    stack_args = ", ".join(
        f"'{t.name}', {'customer_id' if t.per_customer else '0L'}, {t.name}_id"
        for t in tables
    )
    references = _calls(
        data, "customer_id", *(f"{table.name}_id" for table in tables)
    ).selectExpr(
        "customer_id",
        f"stack({len(tables)}, {stack_args}) AS (dimension, owner, entity_id)",
    )
    calls_per_id = aggregate(
        references.where("entity_id IS NOT NULL"),
        references.columns,
        "count(*) AS calls",
    )
    return aggregate(
        calls_per_id.join(
            broadcast_if_small(dimension_keys),
            ["dimension", "owner", "entity_id"],
            "left",
        ),
        ["customer_id", "dimension"],
        "sum(calls) AS calls",
        "sum(IF(was_stored, 0, calls)) AS unresolved_before",
        "sum(IF(was_stored IS NULL, calls, 0)) AS unresolved_after",
        "count_if(was_stored IS NULL) AS missing_ids",
    )


def provider_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls and tokens per customer, day and provider.

    Calls to unknown models are grouped under a null provider. ``retired_model_calls`` counts calls to
    models marked as deleted in the catalogue.
    """
    data = open_data(spark, data_dir)
    models = catalogue_with_parents(data.catalogue(), "model").selectExpr(
        "entity_id AS model_id",
        "parent_id AS provider_id",
        "parent_name AS provider_name",
        "is_deleted AS retired",
    )
    calls = _calls(
        data, *_USER_KEY, f"{utc_day('called_at')} AS day", "model_id", "tokens"
    ).where("model_id IS NOT NULL")
    return aggregate(
        calls.join(models, "model_id", "left"),
        ["customer_id", "day", "provider_id", "provider_name"],
        "count(*) AS calls",
        "coalesce(sum(tokens), 0) AS tokens",
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT model_id) AS models",
        "count_if(retired) AS retired_model_calls",
    )


def top_tools_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's five most called tools, with tool and server names.

    Ties are broken by lowest id. ``share`` is relative to all the customer's tool calls, not just the top five.
    """
    data = open_data(spark, data_dir)
    calls = _calls(data, "customer_id", "mcp_tool_id").where("mcp_tool_id IS NOT NULL")
    calls_per_tool = aggregate(
        calls, ["customer_id", "mcp_tool_id"], "count(*) AS calls"
    )
    # Filtering directly on the rank lets Spark apply the top-N limit in each task before the shuffle.
    top_tools = calls_per_tool.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY customer_id ORDER BY calls DESC, mcp_tool_id) AS place",
    ).where(f"place <= {TOP_TOOLS}")
    return (
        top_tools.join(
            aggregate(calls_per_tool, ["customer_id"], "sum(calls) AS all_calls"),
            "customer_id",
        )
        .join(_tool_lookup(data.catalogue()), "mcp_tool_id", "left")
        .selectExpr(
            "customer_id",
            "place",
            "mcp_tool_id",
            "tool_name",
            "server_name",
            "calls",
            "calls / all_calls AS share",
        )
    )


def access_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage of each active access rule so that unused rules can be retired.

    Returns one row per non-deleted rule, including rules with no calls.
    """
    data = open_data(spark, data_dir)
    rule_key = ["dimension", "customer_id", "rule_id"]
    calls = _calls(
        data, *_USER_KEY, _RULE_DIMENSION, "access_rule_id AS rule_id", "called_at"
    )
    rule_usage = aggregate(
        calls.where("rule_id IS NOT NULL"),
        rule_key,
        "count(*) AS calls",
        "count(DISTINCT user_id) AS users",
        "max(called_at) AS last_called_at",
    )
    rules = (
        data.read("stored_entities")
        .where(f"{_IS_RULE} AND NOT is_deleted")
        .selectExpr("*", "entity_id AS rule_id")
    )
    return (
        rules.select(*rule_key, "name")
        .join(rule_usage, rule_key, "left")
        .fillna(0, ["calls", "users"])
    )


def calls_point_in_time_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's login as of each call, and flag whether it has since changed.

    Returns one row per call with a user. The login is derived by replaying the audit log up to the call
    time and is null before the user's first upsert.
    """
    data = open_data(spark, data_dir)
    changes = checkpoint(_user_changes(data))
    # Sort the current login first in each user's timeline to avoid shuffling the calls a second time.
    current_logins = merge(None, changes).selectExpr(
        "customer_id",
        f"{ENTITY_ID} AS user_id",
        f"{NAME} AS final_login",
        f"{FIRST_ORDINAL} AS moment",
    )
    calls = with_running(
        union(
            _user_timeline(changes, _calls(data, *_USER_KEY, "called_at")).drop(
                "called_at"
            ),
            current_logins,
        ),
        _USER_KEY,
        "moment",
        keys=_user_timeline(
            changes,
            data.read("gateway_calls").select("call_id", *_USER_KEY, "called_at"),
        ),
        login_then=latest("login"),
        flag_then=latest("is_deleted"),
        login_now=latest("final_login"),
    )
    return calls.where("call_id IS NOT NULL").selectExpr(
        "call_id",
        *_USER_KEY,
        "login_then",
        "IF(login_then IS NULL, NULL, flag_then) AS deleted_then",
        "login_then != login_now AS renamed_since",
    )


def calls_after_user_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who made calls while marked as deleted in the audit log.

    Returns one row per such user. A call is counted if the user's latest audit log change as of the
    call is a deletion.
    """
    data = open_data(spark, data_dir)
    changes = checkpoint(_user_changes(data))
    ever_deleted_users = (
        changes.where("is_deleted")
        .selectExpr("customer_id", f"{ENTITY_ID} AS user_id")
        .distinct()
    )
    candidates = _calls(data, *_USER_KEY, "called_at", "tokens").join(
        broadcast_if_small(ever_deleted_users), _USER_KEY, "left_semi"
    )
    timeline = _user_timeline(changes, candidates)
    calls = with_running(
        timeline.drop("login"), _USER_KEY, "moment", deleted_then=latest("is_deleted")
    )
    deleted_user_usage = aggregate(
        calls.where("call_id IS NOT NULL AND deleted_then"),
        _USER_KEY,
        "count(*) AS calls",
        "coalesce(sum(tokens), 0) AS tokens",
        "min(called_at) AS first_call_at",
        "max(called_at) AS last_call_at",
    )
    enriched = with_entity_name(
        deleted_user_usage, data.read("stored_entities"), "user", "user_id", "user"
    )
    return enriched.select(
        *_USER_KEY, "user_name", "calls", "tokens", "first_call_at", "last_call_at"
    )


def _calls(data: DataFolder, *columns: str) -> DataFrame:
    """Return deduplicated calls with ``call_id`` and the given SQL expressions. Assumes duplicates are identical."""
    return data.read("gateway_calls").selectExpr("call_id", *columns).distinct()


def _tool_lookup(catalogue: DataFrame) -> DataFrame:
    return catalogue_with_parents(catalogue, "mcp_tool").selectExpr(
        "entity_id AS mcp_tool_id", "name AS tool_name", "parent_name AS server_name"
    )


def _user_changes(data: DataFolder) -> DataFrame:
    return replay_changes(data.read("audit_log"), default_tables("user"))


def _user_timeline(changes: DataFrame, calls: DataFrame) -> DataFrame:
    """Union user changes and calls, with a ``moment`` sort key that puts changes first on equal timestamps.

    This reduces an as-of join to a single running aggregate, instead of comparing every call with every
    version of its user.
    """
    return union(
        changes.selectExpr(
            "customer_id",
            f"{ENTITY_ID} AS user_id",
            f"{NAME} AS login",
            "is_deleted",
            "array(unix_micros(log_time), 0, tenant_id, change_id) AS moment",
        ),
        calls.where("user_id IS NOT NULL").selectExpr(
            "*", "array(unix_micros(called_at), 1) AS moment"
        ),
    )
