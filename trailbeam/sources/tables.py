"""Declared schemas of the audit log and the configuration tables, with their column rules.

Tables are read with these schemas, never inferred. Descriptions travel as column metadata (``comment``), and the
table description is repeated on every column as ``table_comment`` so it survives projections and Parquet.

The column rules (required columns, length limits, defaults, unique keys, parent key) are the single description
that the configuration jobs in :mod:`trailbeam.operators.config` enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STR = StringType()
LONG = LongType()
INT = IntegerType()
BOOL = BooleanType()
TS = TimestampType()
STR_ARRAY = ArrayType(StringType())


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    comment: str
    required: bool = False
    max_length: int | None = None
    # Default for an omitted column: a SQL expression, evaluated per row (``now`` means the request time).
    default: str | None = None
    json: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    comment: str
    columns: tuple[Column, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    # Column naming a workspace that must exist; ``parent_nullable`` allows NULL there.
    parent_key: str | None = None
    parent_nullable: bool = False
    cascade_delete: bool = False
    stamps_updated_at: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(c.name, c.dtype, True, {"comment": c.comment, "table_comment": self.comment})
                for c in self.columns
            ]
        )


AUDIT_LOG = Table(
    "audit_log",
    "Immutable append-only log of all platform events",
    (
        Column("id", LONG, "Surrogate key, assigned at store time", required=True),
        Column("event_id", STR, "UUIDv7 time-ordered event identifier", required=True),
        Column("event_version", INT, "Schema version of the event", required=True),
        Column("event_type", STR, "Registered event type", required=True, max_length=100),
        Column("platform", STR, "Publishing platform", required=True, max_length=50),
        Column("timestamp", TS, "Event time (UTC)", required=True, default="now"),
        Column("correlation_id", STR, "Links related events in workflows", max_length=255),
        Column("user_id", STR, "Acting user", max_length=255),
        Column("event_data", STR, "Complete event payload in JSON format", required=True, json=True),
        Column("created_at", TS, "Store time (UTC)", required=True, default="now"),
    ),
    unique_keys=(("event_id",),),
)

EVENT_MESSAGES = Table(
    "event_messages",
    "Raw messages as read from the event topic",
    (
        Column("msg_partition", INT, "Topic partition", required=True),
        Column("msg_offset", LONG, "Offset within the partition", required=True),
        Column("msg_key", STR, "Message key: the correlation id"),
        Column("value", STR, "Message body, meant to be one event as a JSON object"),
        Column("msg_timestamp", TS, "Arrival time (UTC)", required=True),
    ),
)

WORKSPACES = Table(
    "workspaces",
    "Compliance workspace configurations",
    (
        Column("id", LONG, "Surrogate key", required=True),
        Column("workspace_id", STR, "Workspace key", required=True, max_length=255),
        Column("user_id", STR, "Owner", required=True, max_length=255),
        Column("name", STR, "Display name", required=True, max_length=500),
        Column("frameworks", STR_ARRAY, "Compliance frameworks followed", required=True, default="array()"),
        Column("jurisdiction", STR, "Region code", required=True, max_length=50),
        Column("modules", STR_ARRAY, "Modules of the product under compliance", required=True, default="array()"),
        Column("github_repo", STR, "Source repository", max_length=500),
        Column("active", BOOL, "Whether events are matched to the workspace", required=True, default="true"),
        Column("settings", STR, "Free-form settings (JSON)", default="'{}'", json=True),
        Column("created_at", TS, "Creation time", required=True, default="now"),
        Column("updated_at", TS, "Last update time", required=True, default="now"),
    ),
    unique_keys=(("workspace_id",),),
    stamps_updated_at=True,
)

PLATFORM_INTEGRATIONS = Table(
    "platform_integrations",
    "Platform integration settings per workspace",
    (
        Column("id", LONG, "Surrogate key", required=True),
        Column("workspace_id", STR, "Owning workspace", required=True, max_length=255),
        Column("platform", STR, "Integrated platform: scraper, code, scan or review", required=True, max_length=50),
        Column("enabled", BOOL, "Whether the integration is on", required=True, default="true"),
        Column("configuration", STR, "Integration settings (JSON)", default="'{}'", json=True),
        Column("last_sync", TS, "Last successful synchronisation"),
        Column("created_at", TS, "Creation time", required=True, default="now"),
        Column("updated_at", TS, "Last update time", required=True, default="now"),
    ),
    unique_keys=(("workspace_id", "platform"),),
    parent_key="workspace_id",
    cascade_delete=True,
    stamps_updated_at=True,
)

EVENT_SUBSCRIPTIONS = Table(
    "event_subscriptions",
    "Event type subscriptions per workspace",
    (
        Column("id", LONG, "Surrogate key", required=True),
        Column("workspace_id", STR, "Subscribing workspace", required=True, max_length=255),
        Column("event_type", STR, "Subscribed event type", required=True, max_length=100),
        Column("platform", STR, "Publishing platform", required=True, max_length=50),
        Column("enabled", BOOL, "Whether the subscription is on", required=True, default="true"),
        Column("filters", STR, "Criteria on payload paths (JSON object)", default="'{}'", json=True),
        Column("created_at", TS, "Creation time", required=True, default="now"),
    ),
    unique_keys=(("workspace_id", "event_type", "platform"),),
    parent_key="workspace_id",
    cascade_delete=True,
)

AUTOMATION_RULES = Table(
    "automation_rules",
    "Custom automation rules per workspace",
    (
        Column("id", LONG, "Surrogate key", required=True),
        Column("workspace_id", STR, "Owning workspace", required=True, max_length=255),
        Column("rule_name", STR, "Rule name (not unique)", required=True, max_length=255),
        Column("event_type", STR, "Event type the rule reacts to", required=True, max_length=100),
        Column("conditions", STR, "Criteria on payload paths (JSON object)", required=True, json=True),
        Column("actions", STR, "Actions to run: JSON list of {type, platform}", required=True, json=True),
        Column("enabled", BOOL, "Whether the rule is on", required=True, default="true"),
        Column("priority", INT, "Higher runs first", default="0"),
        Column("created_at", TS, "Creation time", required=True, default="now"),
        Column("updated_at", TS, "Last update time", required=True, default="now"),
    ),
    parent_key="workspace_id",
    cascade_delete=True,
    stamps_updated_at=True,
)

WORKFLOW_HISTORY = Table(
    "workflow_history",
    "History of executed workflows",
    (
        Column("id", LONG, "Surrogate key", required=True),
        Column("workflow_id", STR, "Run key", required=True, max_length=255),
        Column("workspace_id", STR, "Workspace the run belongs to", max_length=255),
        Column("workflow_type", STR, "Kind of workflow", required=True, max_length=100),
        Column("trigger_event_id", STR, "Event that started the run", required=True, max_length=255),
        Column("status", STR, "started, in_progress, completed or failed", required=True, max_length=50),
        Column("steps", STR, "Steps run so far (JSON list)", required=True, default="'[]'", json=True),
        Column("result", STR, "Result document (JSON)", json=True),
        Column("started_at", TS, "Start time", required=True),
        Column("completed_at", TS, "Completion time"),
        Column("error_message", STR, "Failure description"),
        Column("created_at", TS, "Creation time", required=True, default="now"),
    ),
    unique_keys=(("workflow_id",),),
    parent_key="workspace_id",
    parent_nullable=True,
)

CHANGE_REQUESTS = Table(
    "change_requests",
    "Requested inserts, updates and deletes against the configuration tables and the log",
    (
        Column("request_id", LONG, "Request key; a resubmission repeats the whole row", required=True),
        Column("target_table", STR, "Table the request is for", required=True),
        Column("op", STR, "insert, update or delete", required=True),
        Column("target_key", STR, "workspace_id for workspaces, event_id for audit_log, else the row id"),
        Column("row_data", STR, "New values (JSON object)", json=True),
        Column("requested_by", STR, "Requesting user", required=True),
        Column("requested_at", TS, "Request time", required=True),
    ),
)

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        AUDIT_LOG,
        EVENT_MESSAGES,
        WORKSPACES,
        PLATFORM_INTEGRATIONS,
        EVENT_SUBSCRIPTIONS,
        AUTOMATION_RULES,
        WORKFLOW_HISTORY,
        CHANGE_REQUESTS,
    )
}

CONFIG_TABLES = ("workspaces", "platform_integrations", "event_subscriptions", "automation_rules")


def table_path(folder: str, name: str) -> str:
    """Where a table lives inside a folder of tables: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, file_name: str) -> str:
    """Path of a table for a stream. As a pattern, it may match a single file as well as a folder of part files; a stream
    accepts no plain path to a file."""
    return f"{folder.rstrip('/')}/{{{file_name}}}"


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table with its declared schema and descriptions; nothing is inferred.

    A column the files hold but the schema lacks is not returned; a declared column the files lack reads as NULL.
    """
    return spark.read.schema(TABLES[table].schema).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from a folder of tables."""
    return [scan_table(spark, table_path(folder, n), n) for n in names]
