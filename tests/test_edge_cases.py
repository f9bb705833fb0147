"""Hand-written rows for the boundary rules: history, hashing, upsert, cursors, tags, run
metrics, pricing, utilisation, masking and graph walks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from telemart.functions.keys import fingerprint, surrogate_key
from telemart.functions.tags import completeness_score, extract_tag, key_variants
from telemart.operators import cursors, enrich, graph, history, metrics, quality, silver
from telemart.plans import compute, workflows

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def ts(minutes=0, seconds=0, micros=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


COMPUTE_SCHEMA = ("compute_type string, compute_id string, workspace_id string, name string, "
                  "owner string, size_label string, worker_count bigint, min_workers bigint, "
                  "max_workers bigint, auto_stop_minutes bigint, tags map<string,string>, "
                  "change_time timestamp, delete_time timestamp")


def compute_rows(spark, rows):
    full = [("CLUSTER", cid, ws, name, "o", None, w, 1, 4, 30, tags, t, None)
            for ws, cid, name, w, tags, t in rows]
    return spark.createDataFrame(full, COMPUTE_SCHEMA)


def versions(df):
    return [(r["name"], r["valid_from"], r["valid_to"], r["is_current"])
            for r in df.orderBy("valid_from").collect()]


def test_history_repeats_open_no_version(spark):
    rows = [("ws1", "c1", n, 2, {"a": "1"}, ts(i)) for i, n in enumerate(["A", "A", "B", "A"])]
    h = history.build_history(compute_rows(spark, rows), history.COMPUTE_HISTORY)
    assert versions(h) == [("A", ts(0), ts(2), False), ("B", ts(2), ts(3), False),
                           ("A", ts(3), None, True)]


def test_history_tag_order_is_not_a_change(spark):
    rows = [("ws1", "c1", "A", 2, {"a": "1", "b": "2"}, ts(0)),
            ("ws1", "c1", "A", 2, {"b": "2", "a": "1"}, ts(1)),
            ("ws1", "c1", "A ", 2, {"b": "2", "a": "1"}, ts(2))]
    h = history.build_history(compute_rows(spark, rows), history.COMPUTE_HISTORY)
    assert [v[0] for v in versions(h)] == ["A", "A "]  # a trailing space is a change


def test_history_late_change_splits_interval(spark, tmp_path):
    first = compute_rows(spark, [("ws1", "c1", "A", 2, None, ts(1)),
                                 ("ws1", "c1", "A", 2, None, ts(3)),
                                 ("ws2", "c2", "X", 2, None, ts(1))])
    late = compute_rows(spark, [("ws1", "c1", "B", 2, None, ts(2))])
    store = history.HistoryStore(spark, str(tmp_path / "h"), history.COMPUTE_HISTORY)
    store.load(first)
    store.load(late)
    store.load(late)  # repeated batch changes nothing
    got = store.read().where("compute_id = 'c1'")
    assert versions(got) == [("A", ts(1), ts(2), False), ("B", ts(2), ts(3), False),
                             ("A", ts(3), None, True)]
    full = history.build_history(first.unionByName(late), history.COMPUTE_HISTORY)
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, full.collect()))
    assert store.read().where("compute_id = 'c2' AND is_current").count() == 1


def test_fingerprint_null_and_map_order(spark):
    df = spark.createDataFrame(
        [("a", None, "b", {"x": "1", "y": "2"}), ("a", "b", None, {"y": "2", "x": "1"}),
         ("a", "", "b", {"x": "1", "y": "2"}), ("a", None, "b", {"y": "2", "x": "1"})],
        "c1 string, c2 string, c3 string, m map<string,string>")
    h = [r[0] for r in df.select(fingerprint(df)).collect()]
    assert h[0] != h[1] and h[0] != h[2] and h[0] == h[3]
    assert all(len(x) == 64 for x in h)


def test_surrogate_key_null_in_null_out(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert got[1] is None and len(got[0]) == 64


def test_upsert_updates_only_listed_columns(spark):
    target = spark.createDataFrame([("r1", "SKU_A", Decimal("1.0")), ("r2", "SKU_B", Decimal("2.0"))],
                                   "record_id string, sku_name string, usage_quantity decimal(18,6)")
    batch = spark.createDataFrame([("r1", "SKU_NEW", Decimal("5.0")), ("r3", "SKU_C", None)],
                                  "record_id string, sku_name string, usage_quantity decimal(18,6)")
    out = {r["record_id"]: (r["sku_name"], r["usage_quantity"])
           for r in silver.upsert(target, batch, ["record_id"], ["usage_quantity"]).collect()}
    assert out == {"r1": ("SKU_A", Decimal("5.000000")), "r2": ("SKU_B", Decimal("2.000000")),
                   "r3": ("SKU_C", None)}


LEDGER = ("source_table_name string, target_table_name string, watermark_column string, "
          "watermark_value timestamp, last_updated timestamp, processing_status string, "
          "error_message string, records_processed bigint, processing_duration_ms bigint")


def test_latest_cursor_is_most_recent_success_not_greatest(spark):
    led = spark.createDataFrame([
        ("s", "t", "c", ts(100), ts(1), "SUCCESS", None, 1, 10),
        ("s", "t", "c", ts(50), ts(2), "SUCCESS", None, 1, 10),
        ("s", "t", "c", None, ts(3), "FAILED", "boom", 0, 5)], LEDGER)
    assert cursors.latest_cursors(led).first()["watermark_value"] == ts(50)


def test_stale_at_72_hours(spark):
    as_of = dt.datetime(2026, 12, 31)
    led = spark.createDataFrame([
        ("s1", "t", "c", ts(0), as_of - dt.timedelta(hours=71), "SUCCESS", None, 1, 1),
        ("s2", "t", "c", ts(0), as_of - dt.timedelta(hours=72), "SUCCESS", None, 1, 1)], LEDGER)
    stale = {r["source_table_name"] for r in
             cursors.cursor_health(led, "2026-12-31 00:00:00").where("issue = 'STALE'").collect()}
    assert stale == {"s2"}


def test_prune_keeps_latest_success(spark):
    led = spark.createDataFrame([
        ("s", "t", "c", ts(1), ts(1), "SUCCESS", None, 1, 1),
        ("s", "t", "c", ts(0), ts(0), "SUCCESS", None, 1, 1)], LEDGER)
    kept = cursors.prune_cursors(led, "2026-12-31 00:00:00", 30).collect()
    assert [r["watermark_value"] for r in kept] == [ts(1)]


def test_tag_variants_and_extraction(spark):
    assert key_variants("cost_center") == ["cost_center", "COST_CENTER", "Cost_Center",
                                           "cost-center"]
    df = spark.createDataFrame([({"Cost_Center": "fin"},), ({"Cost-Center": "x"},),
                                ({"cost_center": ""},), (None,), ({"env": "Prod"},)],
                               "tags map<string,string>")
    got = [r[0] for r in df.select(extract_tag("tags", "cost_center")).collect()]
    assert got == ["fin", "Unknown", "", "Unknown", "Unknown"]
    env = [r[0] for r in df.select(extract_tag("tags", "environment")).collect()]
    assert env[-1] == "Prod"


def test_completeness_is_a_prefix_score(spark):
    df = spark.createDataFrame([("unknown", "x", "prod", "t"), ("fin", "unknown", "prod", "t"),
                                ("fin", "bu", "prod", "t"), ("fin", "", "prod", "t")],
                               "cc string, bu string, env string, team string")
    got = [r[0] for r in df.select(completeness_score(*[F.col(c) for c in df.columns])).collect()]
    assert got == [0.0, 0.25, 1.0, 0.25]


RUNS = ("workspace_id string, run_id string, workflow_id string, result_state string, "
        "error_message string, retry_count int, duration_ms bigint, start_time timestamp, "
        "end_time timestamp, parent_run_id string")


def test_run_error_rules(spark):
    runs = spark.createDataFrame([
        ("w", "r1", "j", "FAILED", "out of memory", None, 3_660_000, ts(0), ts(61), None),
        ("w", "r2", "j", "FAILED", "Memory", 1, 10, ts(0), ts(1), None),
        ("w", "r3", "j", "FAILED", "connection reset", 2, 10, ts(0), ts(1), None),
        ("w", "r4", "j", "SUCCEEDED", None, 4, 3_600_000, ts(0), ts(60), None),
        ("w", "r5", "j", "RUNNING", None, 0, None, ts(0), None, None),
        ("w", "r6", "j", "FAILED", None, 3, 3_600_001, ts(0), ts(61), None)], RUNS)
    c = {r["run_id"]: (r["error_category"], r["error_severity"])
         for r in metrics.run_error_classification(runs).collect()}
    assert c == {"r1": ("TIMEOUT", "NONE"), "r2": ("UNKNOWN", "LOW"), "r3": ("NETWORK", "MEDIUM"),
                 "r4": (None, "HIGH"), "r5": (None, "NONE"), "r6": ("TIMEOUT", "MEDIUM")}
    sla = {r["run_id"]: r["sla"] for r in
           runs.select("run_id", metrics.sla_met(F.col("duration_ms"), 3_600_000).alias("sla"))
           .collect()}
    assert sla["r4"] is True and sla["r6"] is False and sla["r5"] is False


def test_duration_truncates_microseconds(spark):
    periods = spark.createDataFrame([
        ("w", "r1", "j", "JOB_RUN", None, ts(0), ts(micros=1999), "SUCCEEDED", None, None, None),
        ("w", "r2", "j", "JOB_RUN", None, ts(0), ts(60), None, None, None, None),
        ("w", "r2", "j", "JOB_RUN", None, ts(60), None, None, None, None, None)],
        "workspace_id string, job_run_id string, job_id string, run_type string, "
        "parent_run_id string, period_start_time timestamp, period_end_time timestamp, "
        "result_state string, termination_code string, error_message string, retry_count int")
    got = {r["run_id"]: r["duration_ms"] for r in silver.silver_workflow_runs(periods).collect()}
    assert got == {"r1": 1, "r2": None}


def test_price_boundary_and_unknown_sku(spark):
    usage = spark.createDataFrame([
        ("u1", "w", "SKU", "AWS", ts(10), Decimal("2")), ("u2", "w", "SKU", "AWS", ts(9), Decimal("2")),
        ("u3", "w", "OTHER", "AWS", ts(10), Decimal("2")), ("u4", "w", "SKU", "AWS", ts(10), Decimal("-1"))],
        "record_id string, workspace_id string, sku_name string, cloud string, "
        "usage_start_time timestamp, usage_quantity decimal(18,6)")
    prices = spark.createDataFrame([
        ("SKU", "AWS", ts(0), None, "USD", "DBU", Decimal("0.5")),
        ("SKU", "AWS", ts(10), None, "USD", "DBU", Decimal("0.75"))],
        "sku_name string, cloud string, price_start_time timestamp, price_end_time timestamp, "
        "currency_code string, usage_unit string, list_price decimal(18,6)")
    got = {r["record_id"]: (r["list_price"], r["total_cost"])
           for r in enrich.price_usage(usage, prices).collect()}
    assert got["u1"][0] == Decimal("0.75") and got["u2"][0] == Decimal("0.5")
    assert got["u3"] == (None, None)
    assert got["u4"][1] == Decimal("-0.750000000000")


def test_utilization_includes_both_ends(spark):
    runs = spark.createDataFrame([("w", "r1", ts(0), ts(150))],
                                 "workspace_id string, run_id string, start_time timestamp, "
                                 "end_time timestamp")
    usage = spark.createDataFrame([("w", {"job_run_id": "r1", "cluster_id": "c1"})],
                                  "workspace_id string, usage_metadata map<string,string>")
    samples = spark.createDataFrame(
        [("w", "c1", ts(m), 10.0, 5.0, 40.0) for m in (0, 30, 60, 90, 120, 150, 151)],
        "workspace_id string, cluster_id string, start_time timestamp, cpu_user_percent double, "
        "cpu_system_percent double, mem_used_percent double")
    r = enrich.run_utilization(runs, usage, samples).first()
    assert r["sample_count"] == 6 and r["avg_cpu_percent"] == 15.0 and r["avg_mem_percent"] == 40.0


def test_masking_is_idempotent(spark):
    # made-up statement text and address for the test
    df = spark.createDataFrame([("ana.x@corp", "select * from t where a = 'it''s' and b = 12.5 and c2 = 3")],
                               "who string, sql string")
    once = df.select(quality.mask_email(F.col("who")).alias("who"),
                     quality.mask_sql_literals(F.col("sql")).alias("sql"))
    twice = once.select(quality.mask_email(F.col("who")).alias("who"),
                        quality.mask_sql_literals(F.col("sql")).alias("sql"))
    r = once.first()
    assert r["who"] == "***@corp"
    assert r["sql"] == "select * from t where a = '?' and b = ? and c2 = ?"
    assert twice.first() == r


def test_lineage_root_and_cycles(spark):
    runs = spark.createDataFrame([("w", "a", None), ("w", "b", "a"), ("w", "c", "b"),
                                  ("w", "d", "zz"), ("w", "x", "y"), ("w", "y", "x"),
                                  ("w", "z", "x")],
                                 "workspace_id string, run_id string, parent_run_id string")
    got = {r["run_id"]: (r["root_run_id"], r["hops"])
           for r in graph.run_lineage_root(runs).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("d", 0),
                   "x": (None, None), "y": (None, None), "z": (None, None)}


def test_task_depth_with_cycle(spark):
    tasks = spark.createDataFrame([
        ("w", "r", "a", []), ("w", "r", "b", ["a"]), ("w", "r", "c", ["a", "b", "missing"]),
        ("w", "r", "p", ["q"]), ("w", "r", "q", ["p"]), ("w", "r", "s", ["q"])],
        "workspace_id string, job_run_id string, task_key string, depends_on_task_keys array<string>")
    got = {r["task_key"]: (r["depth"], r["run_depth"])
           for r in graph.task_dependency_depth(tasks).collect()}
    assert got == {"a": (0, 2), "b": (1, 2), "c": (2, 2), "p": (None, 2), "q": (None, 2),
                   "s": (None, 2)}


def test_quarantine_splits_every_row_once(spark):
    usage = spark.createDataFrame([
        ("r1", "sku a", Decimal("1"), "ORIGINAL", ts(0), ts(60), dt.date(2026, 11, 1), dt.date(2026, 11, 1)),
        ("r2", "SKU_B", Decimal("-1"), "ORIGINAL", ts(60), ts(60), dt.date(2026, 11, 1), dt.date(2026, 11, 9)),
        ("r3", "SKU_C", Decimal("-1"), "RETRACTION", ts(0), ts(60), dt.date(2026, 11, 1), dt.date(2026, 11, 8))],
        "record_id string, sku_name string, usage_quantity decimal(18,6), record_type string, "
        "usage_start_time timestamp, usage_end_time timestamp, usage_date date, ingestion_date date")
    bad, clean = quality.quarantine_usage(usage)
    reasons = {r["record_id"]: r["reasons"] for r in bad.collect()}
    assert reasons == {"r1": ["SKU_FORMAT"],
                       "r2": ["NEGATIVE_QUANTITY", "TIME_ORDER", "LATE_INGEST"]}
    assert [r["record_id"] for r in clean.collect()] == ["r3"]


def test_optional_feeds_complete_node_types_and_runs(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{root}/node_types.parquet").select("node_type").distinct()
    types = compute.dim_node_type(spark, root)
    described = types.where("core_count > 0 AND memory_mb > 0")
    assert described.count() == types.join(known, "node_type").count() > 0
    updates = spark.read.parquet(f"{root}/pipeline_updates.parquet")
    ended = updates.where("end_time IS NOT NULL").select("update_id").distinct().count()
    flows = workflows.stage_runs(spark, root).where("workflow_type = 'PIPELINE'")
    assert flows.count() == updates.select("workspace_id", "update_id").distinct().count()
    assert flows.where("end_time IS NOT NULL").count() == ended > 0
    for table in ("clusters", "job_run_timeline"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{root}/{table}.parquet")
    assert compute.dim_node_type(spark, str(tmp_path)).count() == types.count()
    assert workflows.stage_runs(spark, str(tmp_path)).where("workflow_type = 'PIPELINE'").count() == 0
