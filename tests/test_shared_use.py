"""Warehouse use, table access, pseudonyms and definition drift on small rows made up here, against plain
Python versions or expected rows."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telemart.operators import definitions, identities, table_access, warehouses
from telemart.sources import sinks

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
STATEMENT = ("workspace_id string, compute_id string, compute_type string, executed_by_user_id string, "
             "executed_by string, start_time timestamp, end_time timestamp")


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def ran():
    """(warehouse, user, start, end) in minutes; some last for hours, are empty or still run."""
    rng = random.Random(5)
    return [(rng.choice("aab"), rng.choice(["x", "y", None]), t := rng.randrange(900),
             rng.choice([t, t + 1, t + 7, t + 7, t + 200, None])) for _ in range(60)]


@pytest.fixture(scope="module")
def statements(spark, ran):
    return spark.createDataFrame([("w", house, "WAREHOUSE", None, user, at(start), at(end))
                                  for house, user, start, end in ran], STATEMENT)


def test_cost_is_split_by_use(spark, ran, statements):
    # Periods across the hour, one that overlaps others, one without use, and an empty one.
    slots = [("a", 0, 60, 6.0), ("a", 30, 150, 5.0), ("b", 100, 160, -2.0), ("a", 9000, 9060, 3.0),
             ("b", 60, 60, 1.0), ("c", 0, 60, 0.0)]
    priced = spark.createDataFrame(
        [("w", {"warehouse_id": h}, at(s), at(e), c / 2) for h, s, e, c in slots for _ in range(2)]
        + [("w", {"warehouse_id": "a"}, at(0), at(60), None), ("w", {}, at(0), at(60), 9.0)],
        "workspace_id string, usage_metadata map<string,string>, usage_start_time timestamp, "
        "usage_end_time timestamp, total_cost double")
    want = defaultdict(lambda: [0, 0.0])
    for house, begin, stop, cost in slots:
        use = defaultdict(int)
        for h, user, start, end in ran:
            if h == house and end is not None and min(end, stop) > max(start, begin):
                use[user or "unknown"] += min(end, stop) - max(start, begin)
        for user, minutes in (use or {None: 0}).items():
            want[house, user][0] += minutes * 60_000
            want[house, user][1] += cost * minutes / sum(use.values()) if use else cost
    got = {(r.warehouse_id, r.user_key): (r.used_ms, r.total_cost)
           for r in warehouses.split_warehouse_cost(priced, statements).collect()}
    assert got.keys() == want.keys()
    for key, (used, cost) in got.items():
        assert (used, cost) == (want[key][0], pytest.approx(want[key][1]))


def test_idle_time_counts_minutes_without_statements(spark, ran, statements):
    states = [("a", "RUNNING", 10, 200), ("a", "SCALED_UP", 200, 500), ("a", "STOPPED", 500, 600),
              ("a", "RUNNING", 600, 2000), ("b", "SCALED_DOWN", 0, 60), ("c", "STARTING", 0, 90),
              ("d", "RUNNING", 30, 300)]
    frame = spark.createDataFrame([("w", h, s, at(b), at(e)) for h, s, b, e in states],
                                  "workspace_id string, warehouse_id string, state string, "
                                  "since timestamp, until timestamp")
    want = []
    for house in "abcd":
        up = {m for h, s, b, e in states if h == house and s != "STARTING" and s != "STOPPED"
              for m in range(b, e)}
        running = [sum(h == house and end is not None and start <= m < end for h, _, start, end in ran)
                   if m in up else None for m in range(2001)]
        stretches = re.findall("i+", "".join("i" if n == 0 else "." for n in running))
        busy, peak = sum(bool(n) for n in running), max([n for n in running if n] or [0])
        want.append(("w", house, *[60_000 * n for n in (
            len(up), busy, len(up) - busy, max(map(len, stretches), default=0))], peak))
    assert rows(warehouses.warehouse_idle_time(frame, statements)) == want


@pytest.mark.parametrize("text, reads, writes", [
    ("SELECT * FROM a.b JOIN C.D_1 USING (x) WHERE y = 'from x.y'", "a.b c.d_1", ""),
    ("INSERT INTO TABLE a.b SELECT * FROM a.b, c.d", "a.b", "a.b"),
    ("insert overwrite a.b.c select 'it''s from no.where', 1 -- from x.y\n from\n\tc.d", "c.d", "a.b.c"),
    ("CREATE OR REPLACE TABLE a.b AS SELECT /* from x.y */ 1 FROM(SELECT 2)", "", "a.b"),
    ("CREATE TABLE IF NOT EXISTS a.b (i int)", "", "a.b"),
    ("DELETE  FROM a.b WHERE i IN (SELECT i FROM c.d)", "c.d", "a.b"),
    ("MERGE INTO a.b USING c.d ON true WHEN MATCHED THEN UPDATE SET x = 1", "c.d", "a.b"),
    ("UPDATE a.b SET x = 1; SELECT * FROM nodots", "", "a.b"),
    ("SELECT xfrom a.b, from_c.d, t.from e.f FROM from g.h", "g.h", ""),
    ("SELECT 1 FROM a.b WHERE x = 'unclosed FROM c.d", "a.b", ""),
    ("SELECT 1 FROM a.b /* unclosed FROM c.d", "a.b", ""), ("", "", ""),
    ("SELECT '" + "x''" * 300_000 + "' FROM a.b /*" + "* " * 300_000 + "*/", "a.b", ""),
])
def test_tables_in_statements(spark, text, reads, writes):
    (used,) = spark.createDataFrame([(text,)], "t string").select(
        table_access.tables_used(F.col("t"))).first()
    assert sorted(map(tuple, used)) == sorted([(t, "READ") for t in reads.split()]
                                              + [(t, "WRITE") for t in writes.split()])


def test_access_report_and_lineage(spark):
    texts = ["INSERT INTO s.b SELECT * FROM s.a", "INSERT INTO s.b SELECT * FROM s.a JOIN s.a",
             "INSERT INTO s.c SELECT * FROM s.b", "INSERT INTO s.a SELECT * FROM s.c",
             "INSERT INTO s.d SELECT * FROM s.c", "INSERT INTO s.d SELECT * FROM s.d", None]
    frame = spark.createDataFrame(
        [(t, "FINISHED", "me" if i else None, at(i)) for i, t in enumerate(texts)]
        + [("INSERT INTO s.x SELECT * FROM s.a", "FAILED", "me", at(9))],
        "statement_text string, execution_status string, executed_by string, start_time timestamp")
    report = table_access.data_access_report(frame).where("table_name = 's.a'").drop("table_name")
    assert [(r[0], r[1], r[2]) for r in sorted(report.collect(), key=repr)] == [
        ("me", "READ", 1), ("me", "WRITE", 1), (None, "READ", 1)]
    found = {(r[0][-1], r[1][-1]): (r.steps, r.statement_count, r.last_written is None)
             for r in table_access.table_lineage(frame).collect()}
    once = (1, 1, False)
    assert found == {("a", "b"): (1, 2, False), ("b", "c"): once, ("c", "a"): once, ("c", "d"): once,
                     ("a", "c"): (2, 0, True), ("b", "a"): (2, 0, True), ("b", "d"): (2, 0, True),
                     ("c", "b"): (2, 0, True), ("a", "d"): (3, 0, True)}


def test_pseudonyms_hide_every_address(spark, tmp_path):
    # All addresses are made up.
    values = [("Ann@x.example wrote to <ann@X.example>.", {"k@k": ["bo.b+1@y.example."]}, (1, "é@ü.example")),
              ("a@b.@c.d and a@b_c@d --@-- @ x@", None, None), (None, {"k": None}, (2, None)),
              ("z" * 1_000_000, {}, None), ("no one", {}, (3, "")), ("no one", {}, (3, ""))]
    frame = spark.createDataFrame(values, "t string, m map<string,array<string>>, s struct<n:int,e:string>")
    path = str(tmp_path / "copy")
    assert identities.write_pseudonymized(frame, path, "made-up secret") == (6, 2, 6)
    got = {(r.s or [None])[0] if r.s else (r.t or "")[-1:]: r for r in sinks.read_evolving(spark, path).collect()}
    first, second = got[1], next(r for r in got.values() if r.t and " and " in r.t)
    names = re.findall(r"person-[0-9a-f]{64}", first.t)
    assert names[0] == names[1] and re.sub(r"person-\w+", "P", first.t) == "P wrote to <P>."
    assert re.fullmatch(r"person-\w+\.", first.m["k@k"][0]) and re.fullmatch(r"person-\w+", first.s.e)
    assert re.sub(r"person-[0-9a-f]{64}", "P", second.t) == "PP and PP --@-- @ x@"
    assert got[3].t == "no one" and got[2].t is None and got[2].m == {"k": None}


def test_definition_drift(spark):
    log = spark.createDataFrame(
        [("w", "j", "a", at(0), False, []), ("w", "j", "b", at(0), False, ["a", None]),
         ("w", "j", "b", at(20), False, []), ("w", "j", "c", at(10), False, None),
         ("w", "j", "c", at(20), True, None)],
        "workspace_id string, job_id string, task_key string, change_time timestamp, deleted boolean, "
        "depends_on array<string>")
    runs = spark.createDataFrame(
        [("w", "j", "1", at(5), at(6)), ("w", "j", "2", at(10), at(12)), ("w", "j", "2", at(12), at(30)),
         ("w", "j", "3", at(20), at(21)), ("w", "j", "4", at(20), None), ("w", "k", "5", at(5), at(6))],
        "workspace_id string, job_id string, job_run_id string, period_start_time timestamp, "
        "period_end_time timestamp")
    tasks = spark.createDataFrame(
        [("w", job, run, task, needs) for job, run in (("j", "1"), ("j", "2"), ("j", "3"), ("j", "4"), ("k", "5"))
         for task, needs in (("a", None), ("b", ["a"]), ("b", ["a", "a"]))] + [("w", "j", "1", "d", [])],
        "workspace_id string, job_id string, job_run_id string, task_key string, "
        "depends_on_task_keys array<string>")
    assert rows(definitions.run_definition_drift(runs, tasks, log).drop("workspace_id", "job_id")) == [
        ("1", "d", "NOT_DEFINED"), ("2", "c", "NOT_RUN"), ("3", "b", "DEPENDENCIES")]
