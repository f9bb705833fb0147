"""The tag helpers as SQL functions, so analysts can use them from Spark SQL.

They are SQL-bodied functions (``CREATE TEMPORARY FUNCTION ... RETURN``): Catalyst inlines them
like any built-in expression, so they stay in whole-stage code generation with no Python in the
data path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from telemart.functions.tags import STANDARD_TAGS, TAG_NAMES

_TITLE = ("array_join(transform(split({n}, '_'), "
          "w -> concat(upper(substr(w, 1, 1)), lower(substr(w, 2)))), '_')")


def _variants(name_sql: str) -> list[str]:
    n = name_sql
    return [f"tags[{n}]", f"tags[upper({n})]", f"tags[lower({n})]",
            f"tags[{_TITLE.format(n=n)}]", f"tags[replace({n}, '_', '-')]",
            f"tags[replace({n}, '-', '_')]"]


def function_statements() -> list[str]:
    """CREATE statements of the tag SQL functions."""
    stmts = [
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_extract_tag(tags MAP<STRING, STRING>, "
        "name STRING) RETURNS STRING RETURN coalesce(" + ", ".join(_variants("name")) + ")",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_standardize_tag(value STRING, tag STRING) "
        "RETURNS STRING RETURN CASE "
        "WHEN tag = 'environment' THEN CASE lower(trim(value)) WHEN 'development' THEN 'dev' "
        "WHEN 'stage' THEN 'staging' WHEN 'production' THEN 'prod' ELSE lower(trim(value)) END "
        "WHEN tag = 'business_unit' THEN replace(lower(trim(value)), '_', '-') "
        "ELSE lower(trim(value)) END",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_is_known_tag(value STRING) RETURNS BOOLEAN "
        "RETURN value IS NOT NULL AND value <> 'unknown' AND value <> ''",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_tag_completeness(cc STRING, bu STRING, "
        "env STRING, team STRING) RETURNS DOUBLE RETURN CASE "
        "WHEN NOT tm_is_known_tag(cc) THEN 0.0 WHEN NOT tm_is_known_tag(bu) THEN 0.25 "
        "WHEN NOT tm_is_known_tag(env) THEN 0.5 WHEN NOT tm_is_known_tag(team) THEN 0.75 "
        "ELSE 1.0 END",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_surrogate_key(parts ARRAY<STRING>) "
        "RETURNS STRING RETURN CASE WHEN exists(parts, p -> p IS NULL) THEN NULL "
        "ELSE sha2(array_join(parts, '|'), 256) END",
    ]
    for tag in STANDARD_TAGS:
        names = TAG_NAMES.get(tag, (tag,))
        found = ", ".join(f"tm_extract_tag(tags, '{n}')" for n in names)
        stmts.append(f"CREATE OR REPLACE TEMPORARY FUNCTION tm_{tag}(tags MAP<STRING, STRING>) "
                     f"RETURNS STRING RETURN coalesce({found}, 'Unknown')")
    return stmts


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the tag functions in the session; returns their names."""
    for stmt in function_statements():
        spark.sql(stmt)
    return (["tm_extract_tag", "tm_standardize_tag", "tm_is_known_tag", "tm_tag_completeness",
             "tm_surrogate_key"] + [f"tm_{t}" for t in STANDARD_TAGS])


# Every usage record's allocation tags and completeness, computed with the SQL functions over a
# view ``tm_usage_tags`` of silver usage.
USAGE_TAGS_SQL = """
SELECT record_id, workspace_id,
       tm_surrogate_key(array(workspace_id, 'CLUSTER',
                              coalesce(usage_metadata['cluster_id'], 'unknown'))) AS compute_sk,
       tm_cost_center(custom_tags) AS cost_center,
       tm_business_unit(custom_tags) AS business_unit,
       tm_environment(custom_tags) AS environment,
       tm_team(custom_tags) AS team,
       tm_tag_completeness(
           coalesce(tm_standardize_tag(tm_extract_tag(custom_tags, 'cost_center'), 'cost_center'), 'unknown'),
           coalesce(tm_standardize_tag(tm_extract_tag(custom_tags, 'business_unit'), 'business_unit'), 'unknown'),
           coalesce(tm_standardize_tag(coalesce(tm_extract_tag(custom_tags, 'environment'),
                                                tm_extract_tag(custom_tags, 'env')), 'environment'), 'unknown'),
           coalesce(tm_standardize_tag(tm_extract_tag(custom_tags, 'team'), 'team'), 'unknown')
       ) AS completeness_score
FROM tm_usage_tags
"""
