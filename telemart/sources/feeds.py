"""Bronze feeds: declarative specs for each raw feed and the incremental load into bronze.

A bronze row keeps the whole source row in a ``raw_data`` struct (with a few documented renames),
the promoted id, workspace and cursor columns, the UTC load day, a canonical SHA-256 content hash
of the source row, the load time and a soft-delete flag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemart.functions.keys import fingerprint
from telemart.operators.cursors import EPOCH_START


#: Late rows are looked for at most so many days behind a cursor.
MAX_LOOKBACK_DAYS = 7
#: The moment of a row's load, kept in bronze: later tables take up the rows that came since their own
#: last run, however old the rows' own times are.
LOADED_AT = "loaded_at"


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps into bronze."""
    name: str                      # raw table name, also the bronze table name
    source_name: str               # the feed's name in the load ledger
    cursor_col: str | None         # incremental cursor column; a snapshot without times has none
    id_col: str                    # promoted record id
    renames: dict = field(default_factory=dict)   # source column -> raw_data field name
    casts: dict = field(default_factory=dict)     # raw_data field -> type
    nulls: dict = field(default_factory=dict)     # raw_data field added as a typed NULL
    has_workspace: bool = True
    optional: bool = False

    @property
    def target_name(self) -> str:
        return f"bronze.{self.name}"

    @property
    def partition_cols(self) -> list[str]:
        return ["workspace_id", "load_date"] if self.has_workspace else ["load_date"]


FEEDS = {
    "billing_usage": FeedSpec("billing_usage", "telemetry.billing.usage", "usage_start_time",
                              "record_id"),
    "list_prices": FeedSpec("list_prices", "telemetry.billing.list_prices", "price_start_time",
                            "sku_name", has_workspace=False),
    "clusters": FeedSpec("clusters", "telemetry.compute.clusters", "change_time", "cluster_id",
                         renames={"cluster_name": "name", "owned_by": "owner"},
                         casts={"worker_count": "bigint", "min_autoscale_workers": "bigint",
                                "max_autoscale_workers": "bigint",
                                "auto_termination_minutes": "bigint"}),
    "warehouses": FeedSpec("warehouses", "telemetry.compute.warehouses", "change_time",
                           "warehouse_id", renames={"warehouse_name": "name"},
                           nulls={"owner": "string", "create_time": "timestamp"}),
    "jobs": FeedSpec("jobs", "telemetry.workflow.jobs", "change_time", "job_id"),
    "declarative_flows": FeedSpec("declarative_flows", "telemetry.workflow.pipelines",
                                  "change_time", "pipeline_id"),
    "job_run_timeline": FeedSpec("job_run_timeline", "telemetry.workflow.job_run_timeline",
                                 "period_start_time", "job_run_id",
                                 renames={"period_start_time": "start_time",
                                          "period_end_time": "end_time"}),
    "job_task_run_timeline": FeedSpec("job_task_run_timeline",
                                      "telemetry.workflow.job_task_run_timeline",
                                      "period_start_time", "job_task_run_id",
                                      renames={"period_start_time": "start_time",
                                               "period_end_time": "end_time"}),
    "node_timeline": FeedSpec("node_timeline", "telemetry.compute.node_timeline", "start_time",
                              "cluster_id"),
    "query_history": FeedSpec("query_history", "telemetry.query.history", "start_time",
                              "statement_id", casts={"query_parameters": "json"}),
    "audit_log": FeedSpec("audit_log", "telemetry.access.audit", "event_time", "event_id",
                          renames={"event_time": "timestamp", "response": "result"}),
}

# Feeds that not every platform delivers: loaded when their source exists.
OPTIONAL_FEEDS = {
    "job_tasks": FeedSpec("job_tasks", "telemetry.workflow.job_tasks", "change_time", "task_key",
                          renames={"depends_on_task_keys": "depends_on"}, optional=True),
    "pipeline_updates": FeedSpec("pipeline_updates", "telemetry.workflow.pipeline_updates",
                                 "start_time", "update_id", optional=True),
    "node_types": FeedSpec("node_types", "telemetry.compute.node_types", None, "node_type",
                           has_workspace=False, optional=True),
    "warehouse_events": FeedSpec("warehouse_events", "telemetry.compute.warehouse_events",
                                 "event_time", "warehouse_id",
                                 nulls={"details": "map<string,string>"}, optional=True),
    "storage_ops": FeedSpec("storage_ops", "telemetry.storage.operations", "start_time",
                            "operation_id", optional=True),
}


def raw_payload(source: DataFrame, spec: FeedSpec) -> Column:
    """The ``raw_data`` struct: every source column (renamed and cast per spec) plus typed NULLs."""
    fields: list[Column] = []
    for f in source.schema.fields:
        c = F.col(f"`{f.name}`")
        cast = spec.casts.get(f.name)
        if cast == "json":
            c = F.to_json(c)
        elif cast:
            c = c.cast(cast)
        fields.append(c.alias(spec.renames.get(f.name, f.name)))
    for name, dtype in spec.nulls.items():
        fields.append(F.lit(None).cast(dtype).alias(name))
    return F.struct(*fields)


def bronze_envelope(source: DataFrame, spec: FeedSpec, as_of) -> DataFrame:
    """Source rows wrapped for bronze, one row per distinct content hash.

    The hash covers the whole source row as read (before renames), so equal rows collapse and any
    difference, a NULL against an empty value included, gives another hash. The de-duplication is
    an aggregate on the hash, partial on the map side.
    """
    payload = raw_payload(source, spec)
    if spec.name == "list_prices":
        price = F.coalesce(F.col("pricing.default"), F.lit(0)).cast(T.DecimalType(18, 6))
        payload = F.struct(*[payload[f] for f in _payload_names(source, spec)],
                           price.alias("list_price"))
    lead = [spec.id_col] + (["workspace_id"] if spec.has_workspace else []) + (
        [spec.cursor_col] if spec.cursor_col else [])
    out = source.select(
        *lead,
        F.to_date(spec.cursor_col or F.lit(as_of).cast("timestamp")).alias("load_date"),
        payload.alias("raw_data"),
        fingerprint(source).alias("record_hash"),
        F.lit(spec.name).alias("source_table"),
        F.lit(as_of).cast("timestamp").alias("ingestion_timestamp"),
        F.lit(False).alias("is_deleted"))
    return out.dropDuplicates(["record_hash"])


def _payload_names(source: DataFrame, spec: FeedSpec) -> list[str]:
    return [spec.renames.get(n, n) for n in source.columns] + list(spec.nulls)


def incremental_scan(source: DataFrame, column: str, cursor, inclusive: bool = False) -> DataFrame:
    """Rows past the cursor (``>``, or ``>=`` when inclusive); NULL never passes. No cursor means
    the epoch start. The comparison is a typed literal, so it is pushed into the Parquet scan."""
    c = cursor if isinstance(cursor, Column) else F.lit(
        cursor if cursor is not None else EPOCH_START).cast("timestamp")
    col = F.col(column)
    return source.where(col >= c if inclusive else col > c)


def select_new(source: DataFrame, spec: FeedSpec, cursor, as_of, lookback_days: int = 0
               ) -> DataFrame:
    """The bronze rows a load considers, one per distinct content hash: those past the cursor or, with
    a look-back, those from so many days before it on. A snapshot is considered whole."""
    if spec.cursor_col:
        source = incremental_scan(source, spec.cursor_col, load_start(cursor, lookback_days),
                                  inclusive=lookback_days > 0)
    return bronze_envelope(source, spec, as_of)


def load_start(cursor, lookback_days: int = 0) -> Column:
    """Where a load starts to read. Late rows older than the look-back stay out; that is its limit."""
    if not 0 <= lookback_days <= MAX_LOOKBACK_DAYS:
        raise ValueError(f"lookback_days must be 0 to {MAX_LOOKBACK_DAYS}, not {lookback_days}")
    return F.lit(cursor if cursor is not None else EPOCH_START).cast("timestamp") - F.expr(
        f"INTERVAL {lookback_days} DAYS")


def not_loaded(rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """The rows whose content hash the bronze rows lack."""
    return rows.join(bronze.select("record_hash"), "record_hash", "left_anti").select(*rows.columns)


def source_view(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Live bronze rows back in the raw feed's shape (renames undone, added NULLs dropped)."""
    live = bronze.where(~F.coalesce(F.col("is_deleted"), F.lit(True))
                        & F.col("raw_data").isNotNull())
    back = {v: k for k, v in spec.renames.items()}
    fields = bronze.schema["raw_data"].dataType.fieldNames()
    cols = [F.col(f"raw_data.`{f}`").alias(back.get(f, f)) for f in fields
            if f not in spec.nulls and not (spec.name == "list_prices" and f == "list_price")]
    return live.select(*cols)
