"""Tag extraction, standardisation and scoring as Spark column expressions.

Tags are free-form ``map<string,string>`` values written by people, so the same tag arrives under
several spellings (``cost_center``, ``Cost_Center``, ``COST_CENTER``, ``cost-center``). Extraction
tries a fixed list of spellings in order; keys spelled any other way (``costcenter``, ``Team ``)
do not match unless the map is normalised first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven cost-allocation tags carried on facts, in reporting order.
STANDARD_TAGS = ("cost_center", "business_unit", "department", "data_product", "environment",
                 "team", "project")

# Further tags pulled out of compute entities besides the seven above.
EXTRA_TAGS = ("owner", "application", "service", "tier", "classification")

# Tags whose value may also be written under a second name, tried in this order.
TAG_NAMES = {"environment": ("environment", "env")}

# The four tags of the completeness score, in prefix order.
COMPLETENESS_TAGS = ("cost_center", "business_unit", "environment", "team")

UNKNOWN = "Unknown"
UNKNOWN_STANDARD = "unknown"

# Standard spellings of environment values.
ENVIRONMENT_SYNONYMS = {"development": "dev", "stage": "staging", "production": "prod"}

# Tag taxonomy: tag -> (required, allowed values, default to use).
TAXONOMY = {
    "cost_center": (True, ("finance", "engineering", "marketing", "sales", "operations"), "unknown"),
    "business_unit": (True, ("data-platform", "analytics", "ml-platform", "infrastructure"), "unknown"),
    "department": (False, ("data-engineering", "data-science", "platform-engineering", "devops"), "unknown"),
    "environment": (True, ("dev", "staging", "prod"), "dev"),
    "team": (False, ("data-team", "ml-team", "platform-team", "analytics-team"), "unknown"),
    "project": (False, ("observability", "customer-analytics", "recommendation-engine"), "unknown"),
    "data_product": (False, ("customer-360", "product-analytics", "financial-reporting"), "unknown"),
    "data_classification": (True, ("public", "internal", "confidential", "restricted"), "internal"),
    "retention_policy": (False, ("30-days", "90-days", "1-year", "3-years", "indefinite"), "1-year"),
}


def key_variants(name: str) -> list[str]:
    """Spellings tried for one tag name: as given, upper, lower, title case per ``_`` word,
    ``_`` made ``-``, then ``-`` made ``_``; duplicates dropped, order kept."""
    title = "_".join(w[:1].upper() + w[1:].lower() for w in name.split("_"))
    ordered = [name, name.upper(), name.lower(), title, name.replace("_", "-"), name.replace("-", "_")]
    seen: list[str] = []
    for v in ordered:
        if v not in seen:
            seen.append(v)
    return seen


def tag_lookup_keys(tag: str) -> list[str]:
    """All spellings for a tag, across its alternative names."""
    keys: list[str] = []
    for name in TAG_NAMES.get(tag, (tag,)):
        for v in key_variants(name):
            if v not in keys:
                keys.append(v)
    return keys


def extract_tag(tags: Column | str, tag: str, default: str | None = UNKNOWN) -> Column:
    """First non-NULL value found under the tag's spellings; an empty string counts as a value.
    Values come back as stored (no trimming or case folding). ``default=None`` keeps NULL."""
    m = F.col(tags) if isinstance(tags, str) else tags
    found = F.coalesce(*[m.getItem(k) for k in tag_lookup_keys(tag)])
    return found if default is None else F.coalesce(found, F.lit(default))


def standardize_tag_value(value: Column, tag: str) -> Column:
    """Trimmed and lower-cased; environment synonyms mapped; business unit uses ``-``."""
    v = F.lower(F.trim(value))
    if tag == "environment":
        expr = v
        for raw, std in ENVIRONMENT_SYNONYMS.items():
            expr = F.when(v == F.lit(raw), F.lit(std)).otherwise(expr)
        v = expr
    elif tag == "business_unit":
        v = F.regexp_replace(v, "_", "-")
    return v


def harmonized_tag(tags: Column | str, tag: str) -> Column:
    """Extracted, standardised value; ``unknown`` when the tag is absent."""
    raw = extract_tag(tags, tag, default=None)
    return F.coalesce(standardize_tag_value(raw, tag), F.lit(UNKNOWN_STANDARD))


def is_known(value: Column) -> Column:
    """A harmonised value is known when it is neither ``unknown`` nor empty."""
    return value.isNotNull() & (value != F.lit(UNKNOWN_STANDARD)) & (value != F.lit(""))


def completeness_score(cost_center: Column, business_unit: Column, environment: Column,
                       team: Column) -> Column:
    """Prefix score: 0.25 for each leading known tag, in the order given."""
    k = [is_known(c) for c in (cost_center, business_unit, environment, team)]
    return (F.when(~k[0], F.lit(0.0))
            .when(~k[1], F.lit(0.25))
            .when(~k[2], F.lit(0.5))
            .when(~k[3], F.lit(0.75))
            .otherwise(F.lit(1.0)))


def normalize_tag_map(tags: Column | str) -> Column:
    """Keys lower-cased with every run of characters outside ``a-z0-9`` made one ``_``.

    When several keys normalise alike, the entry with the smallest original key (binary order)
    wins. NULL stays NULL and an empty map stays empty.
    """
    m = F.col(tags) if isinstance(tags, str) else tags
    entries = F.array_sort(F.transform(
        F.map_entries(m),
        lambda e: F.struct(F.regexp_replace(F.lower(e["key"]), "[^a-z0-9]+", "_").alias("nk"),
                           e["key"].alias("k"), e["value"].alias("v"))))
    firsts = F.filter(entries, lambda x, i: (i == 0) | (x["nk"] != F.element_at(entries, i)["nk"]))
    return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["nk"], x["v"])))
