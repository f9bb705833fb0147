"""Access jobs over the audit log: silver events, the user dimension and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.operators import gold, identities, reports, sequences
from telemart.plans import common
from telemart.sources.tables import Raw


def silver_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per audit event."""
    return common.silver_audit(Raw(spark, root))


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """User dimension from statement history and the audit log."""
    raw = Raw(spark, root)
    return gold.dim_user(raw.query_history, raw.audit_log)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per identity and resource: events, failures, first and last access."""
    return reports.user_activity(common.silver_audit(Raw(spark, root)))


def access_after_denial(spark: SparkSession, root: str) -> DataFrame:
    """Identities that were denied a resource and reached it within a day after a permission change."""
    return sequences.access_after_denial(common.silver_audit(Raw(spark, root)), reports.identity_key())


#: Tables that name people.
TABLES_WITH_PEOPLE = ("billing_usage", "clusters", "warehouses", "jobs", "declarative_flows",
                      "job_run_timeline", "job_task_run_timeline", "query_history", "audit_log",
                      "load_ledger")


def pseudonymize_identities(spark: SparkSession, root: str, out_root: str, secret: str) -> DataFrame:
    """Writes copies of the tables under ``out_root`` in which each e-mail address is replaced by a
    pseudonym, the same in all tables and runs with the same secret. One row of counts for each table."""
    raw = Raw(spark, root)

    def copy(name: str) -> tuple:
        return name, *identities.write_pseudonymized(raw.table(name), f"{out_root}/{name}", secret)

    return spark.createDataFrame(common.in_parallel(copy, TABLES_WITH_PEOPLE),
                                 "table_name string, row_count long, changed_rows long, people long")


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct identities per workspace and day."""
    return reports.approx_distinct_users(common.silver_audit(Raw(spark, root)))


# Reference SQL (DuckDB, raw tables as views) for the audit queries.

SILVER_AUDIT_LOG_SQL = """
SELECT workspace_id, event_id, event_time, event_date, service_name, action_name, resource_type,
       resource_id, user_identity.user_id AS user_id, user_identity.email AS email,
       user_identity.service_principal_name AS service_principal_name,
       response.status_code AS status_code, response.error_message AS error_message, source_ip_address
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, event_id) AS rn FROM audit_log) WHERE rn = 1
"""

USER_ACTIVITY_SQL = """
SELECT coalesce(user_id, email, service_principal_name) AS user_key, resource_type, resource_id,
       count(*) AS event_count, count(*) FILTER (WHERE status_code >= 400) AS failed_count,
       min(event_time) AS first_access, max(event_time) AS last_access
FROM (""" + SILVER_AUDIT_LOG_SQL + """) GROUP BY 1, 2, 3
"""

DIM_USER_SQL = """
WITH ids AS (
  SELECT executed_by_user_id AS user_id, executed_by AS user_name, start_time AS seen, false AS is_sp
  FROM query_history
  UNION ALL
  SELECT user_identity.user_id, coalesce(user_identity.email, user_identity.service_principal_name),
         event_time, user_identity.service_principal_name IS NOT NULL FROM audit_log),
named AS (SELECT * FROM (SELECT user_id, user_name, row_number() OVER (PARTITION BY user_id
            ORDER BY seen DESC, user_name DESC) AS rn FROM ids WHERE user_id IS NOT NULL AND user_name IS NOT NULL)
          WHERE rn = 1)
SELECT sha256(i.user_id) AS user_sk, i.user_id, n.user_name,
       CASE WHEN bool_or(i.is_sp) THEN 'SERVICE_PRINCIPAL' ELSE 'USER' END AS user_type,
       min(i.seen) AS first_seen, max(i.seen) AS last_seen
FROM ids i LEFT JOIN named n USING (user_id) WHERE i.user_id IS NOT NULL
GROUP BY i.user_id, n.user_name
"""
