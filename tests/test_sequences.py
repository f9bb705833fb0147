"""Operators over events in time order against plain Python versions, on small random rows made here. Tiny
slices make every busy key span several of them."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from telemart.operators import graph, reports, sequences
from telemart.plans import usage
from telemart.sources import sinks

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def seconds(column):
    return (F.unix_micros(column) / 1_000_000 - START.timestamp()).cast("long").alias(column)


@pytest.fixture(scope="module")
def runs():
    rng = random.Random(3)
    return [("w", rng.choice("aaaab"), f"r{i}", t := rng.randrange(400), rng.choice([None, t + 5, t + 9]),
             rng.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", "CANCELED"]), rng.choice([None, 3, 5, 7, 30]))
            for i in range(300)]


@pytest.fixture(scope="module")
def run_frame(spark, runs):
    return spark.createDataFrame(
        [(*r[:3], at(r[3]), at(r[4]), *r[5:]) for r in runs],
        "workspace_id string, workflow_id string, run_id string, start_time timestamp, "
        "end_time timestamp, result_state string, duration_ms long")


@pytest.mark.parametrize("slice_rows", [7, 100_000])
def test_recovery_times(runs, run_frame, slice_rows):
    want, by_job = [], defaultdict(list)
    for r in sorted(runs, key=lambda r: (r[4] or 0, r[2])):
        if r[4] is not None and r[5] in ("SUCCEEDED", "FAILED"):
            by_job[r[1]].append(r)
    for job, own in by_job.items():
        outage = None
        for r in own:
            if r[5] == "FAILED":
                outage = outage or [job, r[2], 0, r[4]]
                outage[2] += 1
            elif outage:
                want.append((*outage, r[4], (r[4] - outage[3]) * 1000))
                outage = None
        if outage:
            want.append((*outage, None, None))
    got = sequences.job_recovery_times(run_frame, slice_rows).select(
        "workflow_id", "first_run_id", "failed_runs", seconds("failed_at"), seconds("recovered_at"),
        "recovery_ms")
    assert rows(got) == sorted(want)


@pytest.mark.parametrize("slice_rows", [3, 7, 100_000])
@pytest.mark.parametrize("n", [5, 8])
def test_slowdowns(runs, run_frame, n, slice_rows):
    want, before = [], defaultdict(list)
    for r in sorted(runs, key=lambda r: (r[3], r[2])):
        if r[5] == "SUCCEEDED" and r[6] is not None:
            last = before[r[1]][-n:]
            base = median_low(last) if len(last) == n else None
            want.append((r[2], r[6], base, base is not None and r[6] > 2 * base))
            before[r[1]].append(r[6])
    got = sequences.run_slowdowns(run_frame, n, 2.0, slice_rows).select(
        "run_id", "duration_ms", "baseline_ms", "is_slow")
    assert sorted(map(str, rows(got))) == sorted(map(str, want))


@pytest.mark.parametrize("slice_rows", [10, 100_000])
def test_access_after_denial(spark, slice_rows):
    rng = random.Random(4)
    events = [(f"e{i:03}", rng.choice(["u", "v", None]), rng.choice(["f", "f", "g", None]),
               rng.randrange(0, 600) * 3600 // 4, rng.choice(["get", "updatePermissions"]),
               rng.choice([200, 403, 500])) for i in range(500)]
    frame = spark.createDataFrame(
        [("w", e, who, "file", what, at(t), action, status) for e, who, what, t, action, status in events],
        "workspace_id string, event_id string, user string, resource_type string, resource_id string, "
        "event_time timestamp, action_name string, status_code int")
    want, real = [], [e for e in events if e[1] and e[2]]
    for event, who, what, denied, _, status in real:
        if status != 403:
            continue
        grants = [e for e in real if e[2] == what and e[3] > denied and e[4] == "updatePermissions"
                  and e[5] == 200]
        granted = min((e[3] for e in grants), default=None)
        reached = [e[3] for e in real if granted is not None and e[:1] and e[1] == who and e[2] == what
                   and e[3] > granted and e[5] == 200]
        if reached and min(reached) - denied <= 86_400:
            own = any(e[1] == who and e[3] == granted for e in grants)
            want.append((event, who, what, denied, granted, min(reached), own))
    got = sequences.access_after_denial(frame, F.col("user"), slice_rows=slice_rows).select(
        "event_id", "identity", "resource_id", seconds("denied_at"), seconds("granted_at"),
        seconds("accessed_at"), "self_granted")
    assert want and rows(got) == sorted(want)


def test_critical_paths(spark):
    rng = random.Random(5)
    tasks, want = [], []
    for run in range(40):
        keys = [f"t{i}" for i in range(rng.randrange(1, 8))]
        needs = {k: rng.sample(keys[:i], min(i, rng.randrange(3))) + rng.choice([[], ["missing"]])
                 for i, k in enumerate(keys)}
        if run % 5 == 0:
            needs[keys[0]] = [keys[-1]]  # with one task, a task that needs itself
            if len(keys) > 1:
                needs[keys[-1]] = [keys[0]]
        cost = {k: rng.choice([None, 0, 5, 10, 20]) for k in keys}
        tasks += [("w", f"r{run}", k, needs[k] * 2 or None, cost[k]) for k in keys]
        tasks += [("w", f"r{run}", keys[0], None, 1)]  # a second run of a task
        cost[keys[0]] = max(cost[keys[0]] or 0, 1)
        cost = {k: c or 0 for k, c in cost.items()}

        def longest(k, near, seen=()):
            if k in seen:
                raise RecursionError
            return cost[k] + max((longest(x, near, (*seen, k)) for x in near[k]), default=0)

        up = {k: [x for x in needs[k] if x in cost] for k in keys}
        down = {k: [x for x in keys if k in up[x]] for k in keys}
        try:
            paths = {k: longest(k, up) + longest(k, down) - cost[k] for k in keys}
            top = max(paths.values())
            want += [(f"r{run}", k, cost[k], p, top, top - p, p == top) for k, p in paths.items()]
        except RecursionError:
            want += [(f"r{run}", k, cost[k], None, None, None, None) for k in keys]
    frame = spark.createDataFrame(tasks, "workspace_id string, job_run_id string, task_key string, "
                                         "depends_on_task_keys array<string>, duration_ms long")
    assert rows(graph.run_critical_path(frame).drop("workspace_id")) == sorted(want)


def test_warehouse_uptime(spark):
    events = [("a", 0, "STARTING"), ("a", 10, "RUNNING"), ("a", 10, "RUNNING"), ("a", 40, "STOPPING"),
              ("a", 40, "STOPPED"), ("a", 100, "STARTING"), ("b", 30, "RUNNING"), ("b", 900, "STOPPED"),
              ("c", 950, "RUNNING")]
    frame = spark.createDataFrame([("w", w, at(t), kind, None) for w, t, kind in events],
                                  "workspace_id string, warehouse_id string, event_time timestamp, "
                                  "event_type string, cluster_count int")
    got = sequences.warehouse_uptime(frame, at(120)).select("warehouse_id", "state", "intervals",
                                                            "state_ms")
    assert rows(got) == [("a", "RUNNING", 1, 30_000), ("a", "STARTING", 2, 30_000),
                         ("a", "STOPPED", 1, 60_000), ("b", "RUNNING", 1, 90_000)]


def test_rightsizing(spark):
    samples = spark.createDataFrame(
        [("w", "c1", False, 30.0, 10.0, 20.0), ("w", "c1", False, None, 90.0, 40.0),
         ("w", "c1", True, 99.0, 1.0, 99.0), ("w", "c2", False, 90.0, 30.0, 50.0),
         ("w", "c3", False, None, 3.0, 5.0), ("w", "c4", False, 1.0, 1.0, 1.0)],
        "workspace_id string, cluster_id string, driver boolean, cpu_user_percent double, "
        "cpu_system_percent double, mem_used_percent double")
    clusters = spark.createDataFrame(
        [("w", "c1", at(1), "tiny"), ("w", "c1", at(2), "big"), ("w", "c1", at(2), None),
         ("w", "c2", at(1), "big"), ("w", "c3", at(1), "big"), ("w", "c4", at(1), "unlisted")],
        "workspace_id string, cluster_id string, change_time timestamp, worker_node_type string")
    types = spark.createDataFrame(
        [("tiny", 2.0, 1000, None), ("half-b", 4.0, 4000, 0), ("half-a", 4.0, 4000, None),
         ("half-a", 3.0, 9000, 0), ("big", 8.0, 8000, 0), ("gpu", 4.0, 4000, 1)],
        "node_type string, core_count double, memory_mb long, gpu_count long")
    assert rows(reports.rightsize_clusters(samples, clusters, types).drop("workspace_id")) == [
        ("c1", "big", 40.0, 40.0, "half-a", 4.0), ("c2", "big", 100.0, 50.0, "big", 0.0),
        ("c3", "big", None, 5.0, None, None), ("c4", "unlisted", 2.0, 1.0, None, None)]


def test_release_survives_a_failure_between_its_writes(spark, data_dir, tmp_path, monkeypatch):
    root, folder = f"{data_dir}/odd", str(tmp_path)
    usage.split_usage(spark, root, folder)
    everything = sinks.read_evolving(spark, f"{root}/billing_usage.parquet").count()

    def sizes():
        return [sinks.read_evolving(spark, f"{folder}/{t}").count()
                for t in ("billing_usage", "billing_usage_quarantine")]

    before = sizes()
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            usage.release_repaired(spark, folder)
    released = usage.release_repaired(spark, folder).where("released").count()
    assert released > 0 and sizes() == [before[0] + released, before[1] - released]
    assert sum(sizes()) == everything
    assert usage.release_repaired(spark, folder).where("released").count() == 0


def test_query_shapes(spark):
    texts = ["SELECT  a\nFROM t WHERE x = 'It''s'", "select a from T where x='b'", None,
             " select a from t where x = 'b' ", "select a from t where x = 12.5"]
    frame = spark.createDataFrame(
        [(t, "FINISHED", u, 5, None, 2, at(i)) for i, (t, u) in enumerate(zip(texts, "abcdb"))],
        "statement_text string, execution_status string, executed_by string, total_duration_ms long, "
        "read_bytes long, spilled_local_bytes long, start_time timestamp")
    from telemart.operators.quality import mask_sql_literals
    got = reports.query_shape_report(frame, mask_sql_literals(F.col("statement_text")))
    assert rows(got.select("query_shape", "statement_count", "user_count", "total_duration_ms",
                           "read_bytes")) == [
        ("select a from t where x = '?'", 2, 2, 10, 0), ("select a from t where x = ?", 1, 1, 5, 0),
        ("select a from t where x='?'", 1, 1, 5, 0)]
