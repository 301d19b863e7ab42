"""Constraint checks of the warehouse's declared keys and references, and the source profile."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import count_rows, duplicate_keys, profile_columns, rule_counts
from ..sources.schemas import SOURCE_TABLES
from . import warehouse as wh

#: Natural key of each dimension.
NATURAL_KEYS = {"dim_date": "full_date", "dim_time": "full_time", "dim_client": "client_id",
                "dim_geography": "city_id", "dim_site": "site_id", "dim_courier": "courier_id",
                "dim_urgency": "service_type_id", "dim_state": "state_order",
                "dim_incident": "incident_type_id"}

FACT_NULL_RULES = ["date_key", "time_key", "client_key", "origin_site_key",
                   "destination_geography_key", "state_key", "state_ts"]


def check_constraints(src: Mapping[str, DataFrame], w: Mapping[str, DataFrame]) -> DataFrame:
    """Fifteen rule counts, each present even at zero."""
    events = src["state_events"]
    unique = events.dropDuplicates(["event_id"])
    fact = w["fact_state_change"]
    rules: dict[str, DataFrame] = {
        "event_repeated_row": events.agg(
            (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("n")),
        "event_unknown_service": count_rows(
            unique.join(src["services"].select("service_id"), "service_id", "left_anti")),
    }
    fact_counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_NULL_RULES],
                           F.count_if(F.col("courier_key") == wh.UNASSIGNED_KEY).alias("_cour"),
                           F.count_if(F.col("urgency_key") == wh.UNASSIGNED_KEY).alias("_urg"))
    fact_rules = {f"fact_null_{c}": c for c in FACT_NULL_RULES} | {
        "fact_unassigned_courier": "_cour", "fact_unknown_urgency": "_urg"}
    # One aggregate over the fact, unpacked into a row per rule.
    listed = ", ".join(f"'{rule}', {c}" for rule, c in fact_rules.items())
    fact_violations = fact_counts.selectExpr(f"stack({len(fact_rules)}, {listed}) AS (rule, violations)")
    rules["site_unknown_geography"] = count_rows(
        w["dim_site"], F.col("geography_key") == wh.UNASSIGNED_KEY)
    rules["courier_without_account"] = count_rows(
        src["couriers"].join(w["dim_courier"].select("courier_id"), "courier_id", "left_anti"))
    rules["city_without_department"] = count_rows(
        src["cities"].join(w["dim_geography"].select("city_id"), "city_id", "left_anti"))
    dup = None
    for name, key in NATURAL_KEYS.items():
        part = duplicate_keys(w[name], key)
        dup = part if dup is None else dup.unionByName(part)
    rules["dimension_duplicate_natural_key"] = dup.agg(F.sum("n").alias("n"))
    return rule_counts(rules).unionByName(fact_violations)


def source_profile(src: Mapping[str, DataFrame]) -> DataFrame:
    return profile_columns({name: src[name] for name in SOURCE_TABLES})
