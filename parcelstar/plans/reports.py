"""Reports over the star schema.

Every report takes the warehouse as a mapping from table name to DataFrame (stored tables or the
lazy builders) and returns a DataFrame. Conventions that hold throughout:

* "services" means ``count(DISTINCT service_id)``; it is never summed across days or months.
  Distinct counts are planned by Spark as a partial aggregate on (group, service) followed by a
  count, so a hot client or service is combined map-side before any shuffle.
* The fact is first reduced to the few columns and distinct rows a report needs, and only then
  joined to the dimensions that grow with the data; bounded dimensions (calendar, clock, states,
  urgencies, incident types) are broadcast.
* Per-service orderings (last state, transitions) use the skew-safe sequence operators.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_label, month_name
from ..functions.text import concat_label
from ..functions.timeparse import MICROS_PER_HOUR, epoch_hour, hours_between, micros_between
from ..session import checkpointed
from ..operators.grids import dense_grid, matrix_density, pivot_matrix, share_of_total
from ..operators.quantiles import exact_quantiles
from ..operators.selection import best_per_key, top_k, top_n_per_group
from ..operators.sketches import approx_distinct_by, distinct_sketch_by, union_estimate
from ..operators.sequences import (first_time_per_state, lifecycle_bounds, previous_in_sequence,
                                   running_max_in_sequence)

Warehouse = Mapping[str, DataFrame]

INITIAL_STATE = "Iniciado"
TERMINAL_STATE = "Terminado completo"
MAX_DELIVERY_HOURS = 1000
MAX_PHASE_HOURS = 500

# Snapshot columns for the process states by rank.
SNAPSHOT_STATES = [(1, "initiated_ts"), (2, "assigned_ts"), (3, "picked_up_ts"),
                   (4, "delivered_ts"), (5, "completed_ts")]

# Promised delivery per urgency category: hours limit, or None for "same calendar day".
PROMISES = {"Alta": 1, "Media": 3, "Baja": None}


def _nulls_last(col: str) -> Column:
    return F.col(col).asc_nulls_last()


def _b(df: DataFrame) -> DataFrame:
    return F.broadcast(df)


def fact_states(w: Warehouse, columns: list[str] | None = None) -> DataFrame:
    """Fact rows whose state_key matches dim_state, with state_order and state_name."""
    fact = w["fact_state_change"]
    if columns:
        fact = fact.select(*sorted(set(columns) | {"state_key"}))
    states = w["dim_state"].select("state_key", "state_order", "state_name")
    return fact.join(_b(states), "state_key")


def _months(w: Warehouse) -> DataFrame:
    return w["dim_date"].select("date_key", "year", "month", "month_name")


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", month_label(F.col("month_name"), F.col("year")))


# ---------------------------------------------------------------- the nine business questions

def services_by_month(w: Warehouse) -> DataFrame:
    """Distinct services with any state change in each calendar month."""
    fact = w["fact_state_change"].select("date_key", "service_id").where(F.col("date_key").isNotNull())
    per_month = (fact.join(_b(_months(w)), "date_key")
                 .groupBy("year", "month", "month_name")
                 .agg(F.count_distinct("service_id").alias("total_services")))
    return _with_label(per_month).select("year", "month", "month_name", "label", "total_services")


def _initiated(w: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    fact = fact if fact is not None else w["fact_state_change"]
    initial = w["dim_state"].where(F.col("state_name") == INITIAL_STATE).select("state_key")
    return fact.join(_b(initial), "state_key", "left_semi")


def requests_by_weekday(w: Warehouse) -> DataFrame:
    rows = _initiated(w).where(F.col("date_key").isNotNull()).select("date_key", "service_id")
    days = w["dim_date"].select("date_key", "day_of_week", "day_name")
    return (rows.join(_b(days), "date_key").groupBy("day_of_week", "day_name")
            .agg(F.count_distinct("service_id").alias("total_services")))


def requests_by_hour(w: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    rows = _initiated(w, fact).where(F.col("time_key").isNotNull()).select("time_key", "service_id")
    hours = w["dim_time"].select("time_key", "hour")
    return (rows.join(_b(hours), "time_key").groupBy("hour")
            .agg(F.count_distinct("service_id").alias("total_services")))


def _client_month_counts(w: Warehouse) -> DataFrame:
    """(client_name, year, month, services) for cells with facts, pre-reduced before the join to
    the client dimension."""
    cells = (w["fact_state_change"].select("client_key", "date_key", "service_id")
             .where(F.col("date_key").isNotNull() & F.col("client_key").isNotNull())
             .join(_b(_months(w)), "date_key")
             .select("client_key", "year", "month", "service_id").distinct())
    names = w["dim_client"].select("client_key", "client_name")
    # A service belongs to one client, so distinct (client, month, service) rows count once.
    return (cells.join(names, "client_key").groupBy("client_name", "year", "month")
            .agg(F.count_distinct("service_id").alias("total_services")))


def _active_months(w: Warehouse) -> DataFrame:
    """The months that have facts."""
    return (w["fact_state_change"].select("date_key").where(F.col("date_key").isNotNull())
            .distinct().join(_b(_months(w)), "date_key")
            .select("year", "month", "month_name").distinct())


def services_by_client_month(w: Warehouse) -> DataFrame:
    """Every client name crossed with every month that has facts, zero-filled."""
    months = _active_months(w)
    names = w["dim_client"].select("client_name").distinct()
    grid = dense_grid(names, months, _client_month_counts(w), ["client_name"], ["year", "month"],
                      "total_services", fill=0)
    return grid.select("client_name", "year", "month", "month_name",
                       F.col("total_services").cast("long").alias("total_services"))


def client_month_matrix(w: Warehouse) -> DataFrame:
    """The client-by-month grid pivoted wide, one column per month label in time order."""
    long = _with_label(services_by_client_month(w).where(F.col("client_name").isNotNull()))
    # The month list is bounded by the calendar (at most one entry per calendar month).
    labels = [r["label"] for r in _with_label(_active_months(w)).orderBy("year", "month").collect()]
    return pivot_matrix(long, "client_name", "label", "total_services", labels, fill=0)


def client_month_density(w: Warehouse) -> DataFrame:
    long = services_by_client_month(w).where(F.col("client_name").isNotNull())
    return matrix_density(long, "client_name", ["year", "month"], "total_services")


def top_couriers(w: Warehouse, k: int = 15) -> DataFrame:
    rows = w["fact_state_change"].select("courier_key", "service_id").distinct()
    names = w["dim_courier"].select("courier_key", "courier_name")
    counts = (rows.join(names, "courier_key").groupBy("courier_name")
              .agg(F.count_distinct("service_id").alias("total_services")))
    return top_k(counts, [F.desc("total_services"), _nulls_last("courier_name")], k)


def _site_groups(w: Warehouse) -> DataFrame:
    """(client_name, site_name, services) for fact rows whose origin site and its owner resolve."""
    rows = w["fact_state_change"].select("origin_site_key", "service_id").distinct()
    sites = w["dim_site"].select(F.col("site_key").alias("origin_site_key"), "site_name",
                                 "client_key")
    clients = w["dim_client"].select("client_key", "client_name")
    return (rows.join(sites, "origin_site_key").join(clients, "client_key")
            .groupBy("client_name", "site_name")
            .agg(F.count_distinct("service_id").alias("total_services")))


def top_sites(w: Warehouse, k: int = 20) -> DataFrame:
    groups = _site_groups(w).withColumn(
        "label", concat_label(F.col("site_name"), " (", F.col("client_name"), ")"))
    ranked = top_k(groups, [F.desc("total_services"), _nulls_last("client_name"),
                            _nulls_last("site_name")], k)
    return ranked.select("client_name", "site_name", "label", "total_services")


def service_lifecycle(w: Warehouse) -> DataFrame:
    """Per service: first state change, last completion, finished flag and hours between."""
    rows = fact_states(w, ["service_id", "state_ts"])
    bounds = lifecycle_bounds(rows, "service_id", "state_ts",
                              F.col("state_name") == TERMINAL_STATE)
    return bounds.select("service_id", "start_ts", "end_ts",
                         F.col("end_ts").isNotNull().alias("finished"),
                         hours_between(F.col("start_ts"), F.col("end_ts")).alias("hours"))


def delivered_services(w: Warehouse, max_hours: int = MAX_DELIVERY_HOURS) -> DataFrame:
    """Finished services with ``0 <= hours < max_hours``, with exact microseconds and hours."""
    life = service_lifecycle(w).withColumn("micros",
                                           micros_between(F.col("start_ts"), F.col("end_ts")))
    return (life.where((F.col("micros") >= 0) & (F.col("micros") < max_hours * MICROS_PER_HOUR))
            .select("service_id", "start_ts", "end_ts", "micros", "hours"))


def _exact_mean_hours(micros: str = "micros") -> Column:
    """Mean of integer microseconds summed exactly as decimal, in hours."""
    total = F.sum(F.col(micros).cast("decimal(38,0)"))
    return (total / F.count(micros)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def average_delivery_time(w: Warehouse, max_hours: int = MAX_DELIVERY_HOURS) -> DataFrame:
    return delivered_services(w, max_hours).agg(_exact_mean_hours().alias("avg_hours"))


def _state_names(w: Warehouse, order_col: str, name_col: str) -> DataFrame:
    return _b(w["dim_state"].select(F.col("state_order").alias(order_col),
                                    F.col("state_name").alias(name_col)))


def service_transitions(w: Warehouse) -> DataFrame:
    """Every consecutive pair of a service's state changes in (rank, time, key) order."""
    rows = fact_states(w, ["state_change_key", "service_id", "state_ts", "urgency_key"])
    ts = F.col("state_ts")
    # Only fixed-width values are carried (the rank, not the name), so the per-bucket summary is a
    # hash aggregate; names come back from the bounded state dimension.
    paired = previous_in_sequence(
        rows, group=["service_id"],
        # Buckets: state rank, then the hour of the change (undated changes sort first).
        buckets=[F.col("state_order"), F.coalesce(epoch_hour(ts), F.lit(-(2 ** 62)))],
        order=[ts.asc_nulls_first(), F.col("state_change_key")],
        rank=[ts, F.col("state_change_key")],
        carry=["state_order", "state_ts"])
    return (paired.where(F.col("has_prev"))
            .join(_state_names(w, "prev_state_order", "from_state"), "prev_state_order")
            .select("state_change_key", "service_id", "from_state",
                    F.col("state_name").alias("to_state"),
                    hours_between(F.col("prev_state_ts"), ts).alias("hours"),
                    "urgency_key"))


def kept_phase_pairs(w: Warehouse, max_hours: int = MAX_PHASE_HOURS) -> DataFrame:
    pairs = service_transitions(w)
    return (pairs.where((F.col("from_state") != F.col("to_state"))
                        & (F.col("hours") >= 0) & (F.col("hours") < max_hours))
            .withColumn("phase", concat_label(F.col("from_state"), " -> ", F.col("to_state"))))


def phase_delays(w: Warehouse, max_hours: int = MAX_PHASE_HOURS) -> DataFrame:
    return (kept_phase_pairs(w, max_hours).groupBy("phase")
            .agg(F.avg("hours").alias("avg_hours")))


def incident_frequency(w: Warehouse) -> DataFrame:
    counts = w["fact_state_change"].groupBy("incident_key").agg(F.count(F.lit(1)).alias("n"))
    names = w["dim_incident"].select("incident_key", "incident_description")
    per_name = (counts.join(_b(names), "incident_key").groupBy("incident_description")
                .agg(F.sum("n").cast("long").alias("occurrences")))
    return share_of_total(per_name, "occurrences", "pct")


# ---------------------------------------------------------------- further reports

def client_coverage(w: Warehouse) -> DataFrame:
    clients = w["dim_client"].select("client_key")
    used = w["fact_state_change"].select("client_key")
    active = clients.join(used, "client_key", "left_semi")
    row = (clients.agg(F.count(F.lit(1)).alias("clients"))
           .withColumn("with_services", active.agg(F.count(F.lit(1))).scalar()))
    return row.select("clients", "with_services",
                      (F.col("clients") - F.col("with_services")).alias("without_services"))


def top_sites_per_client(w: Warehouse, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(_site_groups(w), ["client_name"],
                             [F.desc("total_services"), _nulls_last("site_name")], n)
    return ranked.select("client_name", "rank", "site_name", "total_services")


def busy_couriers_by_hour(w: Warehouse) -> DataFrame:
    rows = (fact_states(w, ["time_key", "courier_key", "service_id"])
            .where(F.col("time_key").isNotNull() & (F.col("state_name") != INITIAL_STATE))
            .join(w["dim_courier"].select("courier_key"), "courier_key", "left_semi"))
    hours = w["dim_time"].select("time_key", "hour")
    return (rows.join(_b(hours), "time_key").groupBy("hour")
            .agg(F.count_distinct("courier_key").alias("couriers"),
                 F.count_distinct("service_id").alias("services")))


def accumulating_snapshot(w: Warehouse) -> DataFrame:
    states = w["dim_state"].select("state_key", "state_order")
    rows = (w["fact_state_change"].select("service_id", "state_key", "state_ts")
            .join(_b(states), "state_key", "left"))
    return first_time_per_state(rows, "service_id", "state_order", "state_ts", SNAPSHOT_STATES,
                                "state_changes")


def top_routes(w: Warehouse, k: int = 10) -> DataFrame:
    rows = (w["fact_state_change"]
            .select("origin_site_key", "destination_geography_key", "service_id").distinct())
    geo = w["dim_geography"].select("geography_key", "city")
    sites = w["dim_site"].select(F.col("site_key").alias("origin_site_key"),
                                 F.col("geography_key").alias("origin_geography_key"))
    routes = (rows.join(sites, "origin_site_key")
              .join(_b(geo.select(F.col("geography_key").alias("origin_geography_key"),
                                  F.col("city").alias("origin_city"))), "origin_geography_key")
              .join(_b(geo.select(F.col("geography_key").alias("destination_geography_key"),
                                  F.col("city").alias("destination_city"))),
                    "destination_geography_key")
              .groupBy("origin_city", "destination_city")
              .agg(F.count_distinct("service_id").alias("total_services")))
    return top_k(routes, [F.desc("total_services"), F.col("origin_city"),
                          F.col("destination_city")], k)


def requests_by_weekday_hour(w: Warehouse) -> DataFrame:
    rows = (_initiated(w).where(F.col("date_key").isNotNull() & F.col("time_key").isNotNull())
            .select("date_key", "time_key", "service_id"))
    return (rows.join(_b(w["dim_date"].select("date_key", "day_of_week")), "date_key")
            .join(_b(w["dim_time"].select("time_key", "hour")), "time_key")
            .groupBy("day_of_week", "hour")
            .agg(F.count_distinct("service_id").alias("total_services")))


def requests_by_day_part(w: Warehouse) -> DataFrame:
    rows = _initiated(w).where(F.col("time_key").isNotNull()).select("time_key", "service_id")
    return (rows.join(_b(w["dim_time"].select("time_key", "day_part")), "time_key")
            .groupBy("day_part").agg(F.count_distinct("service_id").alias("total_services")))


def top_couriers_per_month(w: Warehouse, n: int = 5) -> DataFrame:
    rows = (w["fact_state_change"].select("date_key", "courier_key", "service_id")
            .where(F.col("date_key").isNotNull())
            .join(_b(_months(w)), "date_key")
            .groupBy("year", "month", "courier_key")
            .agg(F.count_distinct("service_id").alias("total_services")))
    couriers = w["dim_courier"].select("courier_key", "courier_id", "courier_name")
    ranked = top_n_per_group(rows.join(couriers, "courier_key"), ["year", "month"],
                             [F.desc("total_services"), F.col("courier_id")], n)
    return ranked.select("year", "month", "rank", "courier_id", "courier_name", "total_services")


def monthly_kpis(w: Warehouse) -> DataFrame:
    """Monthly totals. A service has one client and one courier, so its changes of a month are reduced to one row
    before anything distinct is counted."""
    states = w["dim_state"].select("state_key", "state_name")
    couriers = w["dim_courier"].select("courier_key", F.lit(True).alias("_known_courier"))

    def reached(state: str) -> Column:
        return F.max(F.when(F.col("state_name") == state, 1).otherwise(0))

    services = (w["fact_state_change"]
                .select("date_key", "state_key", "courier_key", "client_key", "service_id")
                .where(F.col("date_key").isNotNull())
                .join(_b(_months(w)), "date_key")
                .join(_b(states), "state_key", "left")
                .groupBy("year", "month", "service_id").agg(
                    reached(INITIAL_STATE).alias("started"), reached(TERMINAL_STATE).alias("finished"),
                    F.max("courier_key").alias("courier_key"), F.max("client_key").alias("client_key"),
                    F.count(F.lit(1)).alias("changes")))
    return services.join(couriers, "courier_key", "left").groupBy("year", "month").agg(
        F.count("service_id").alias("services"),
        F.sum("started").alias("started_services"),
        F.sum("finished").alias("finished_services"),
        F.count_distinct(F.when(F.col("_known_courier"), F.col("courier_key")))
        .alias("active_couriers"),
        F.count_distinct("client_key").alias("active_clients"),
        F.sum("changes").alias("state_changes"))


def _service_rollup(w: Warehouse, key: str) -> DataFrame:
    """One row per service with its ``key`` (client or courier), finished and incident flags and
    its delivery microseconds when kept by the delivery-time rules."""
    states = w["dim_state"].select("state_key", "state_name")
    per_service = (w["fact_state_change"].select("service_id", key, "state_key", "incident_key")
                   .join(_b(states), "state_key", "left")
                   .groupBy("service_id", key)
                   .agg(F.max(F.col("state_name") == TERMINAL_STATE).alias("finished"),
                        F.max(F.col("incident_key") != 1).alias("has_incident")))
    kept = delivered_services(w).select("service_id", "micros")
    return per_service.join(kept, "service_id", "left")


def _scorecard(w: Warehouse, key: str) -> DataFrame:
    rollup = _service_rollup(w, key)
    return rollup.groupBy(key).agg(
        F.count_distinct("service_id").alias("services"),
        F.count_distinct(F.when(F.col("finished"), F.col("service_id"))).alias("finished_services"),
        _exact_mean_hours().alias("avg_delivery_hours"),
        F.count_distinct(F.when(F.col("has_incident"), F.col("service_id")))
        .alias("incident_services"))


def client_scorecard(w: Warehouse) -> DataFrame:
    clients = w["dim_client"].select("client_key", "client_id", "client_name")
    return (_scorecard(w, "client_key").join(clients, "client_key")
            .select("client_id", "client_name", "services", "finished_services",
                    "avg_delivery_hours", "incident_services"))


def courier_scorecard(w: Warehouse) -> DataFrame:
    couriers = w["dim_courier"].select("courier_key", "courier_id", "courier_name",
                                       "vehicle_type")
    return (_scorecard(w, "courier_key").join(couriers, "courier_key")
            .select("courier_id", "courier_name", "vehicle_type", "services",
                    "finished_services", "avg_delivery_hours", "incident_services"))


def courier_daily_workload(w: Warehouse) -> DataFrame:
    rows = (w["fact_state_change"].select("date_key", "courier_key", "service_id")
            .where(F.col("date_key").isNotNull())
            .groupBy("courier_key", "date_key")
            .agg(F.count_distinct("service_id").alias("services"),
                 F.count(F.lit(1)).alias("state_changes")))
    couriers = w["dim_courier"].select("courier_key", "courier_id")
    days = w["dim_date"].select("date_key", "full_date")
    return (rows.join(couriers, "courier_key").join(_b(days), "date_key")
            .select("courier_id", "full_date", "services", "state_changes"))


def demand_by_destination_city_month(w: Warehouse) -> DataFrame:
    rows = (w["fact_state_change"]
            .select("date_key", "destination_geography_key", "service_id")
            .where(F.col("date_key").isNotNull())
            .join(_b(_months(w)), "date_key")
            .groupBy(F.col("destination_geography_key").alias("geography_key"), "year", "month")
            .agg(F.count_distinct("service_id").alias("total_services")))
    geo = w["dim_geography"].select("geography_key", "city_id", "city", "department")
    return (rows.join(_b(geo), "geography_key")
            .select("city_id", "city", "department", "year", "month", "total_services"))


def site_activity_by_month(w: Warehouse) -> DataFrame:
    rows = (w["fact_state_change"].select("date_key", "origin_site_key", "service_id")
            .where(F.col("date_key").isNotNull())
            .join(_b(_months(w)), "date_key")
            .groupBy(F.col("origin_site_key").alias("site_key"), "year", "month")
            .agg(F.count_distinct("service_id").alias("total_services")))
    sites = w["dim_site"].select("site_key", "site_id", "site_name")
    return (rows.join(sites, "site_key")
            .select("site_id", "site_name", "year", "month", "total_services"))


def client_monthly_cohorts(w: Warehouse) -> DataFrame:
    active = (w["fact_state_change"].select("date_key", "client_key")
              .where(F.col("date_key").isNotNull())
              .join(w["dim_client"].select("client_key"), "client_key", "left_semi")
              .join(_b(_months(w)), "date_key")
              .select("client_key", "year", "month").distinct())
    ym = F.col("year") * 12 + F.col("month") - 1
    cohort = active.groupBy("client_key").agg(F.min(ym).alias("_cohort"))
    joined = active.join(cohort, "client_key").withColumn("_ym", ym)
    return (joined.groupBy("_cohort", "year", "month")
            .agg(F.count(F.lit(1)).alias("active_clients"))
            .select((F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
                    (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    "year", "month",
                    (F.col("year") * 12 + F.col("month") - 1 - F.col("_cohort")).cast("int")
                    .alias("months_since"),
                    "active_clients"))


def _last_state(w: Warehouse) -> DataFrame:
    """Per service: its last row in (rank, time with NULL first, key) order, whether any row
    completes it, and its latest non-NULL time. One map-side-combined hash aggregate (only
    fixed-width values in the struct); the state name is looked up afterwards."""
    rows = fact_states(w, ["service_id", "state_ts", "state_change_key"])
    last = F.struct(F.col("state_order"), F.col("state_ts"), F.col("state_change_key"))
    agg = rows.groupBy("service_id").agg(
        F.max(last).alias("_last"),
        F.max(F.col("state_name") == TERMINAL_STATE).alias("finished"),
        F.max("state_ts").alias("last_ts"))
    return (agg.withColumn("_last_order", F.col("_last.state_order"))
            .join(_state_names(w, "_last_order", "_last_name"), "_last_order")
            .withColumn("_last", F.struct(F.col("_last.state_ts").alias("state_ts"),
                                          F.col("_last_name").alias("state_name"))))


def current_service_status(w: Warehouse) -> DataFrame:
    return _last_state(w).select("service_id", F.col("_last.state_name").alias("state_name"),
                                 F.col("_last.state_ts").alias("state_ts"), "finished")


def stuck_services(w: Warehouse, as_of: dt.datetime = dt.datetime(2026, 1, 1),
                   idle_hours: int = 48) -> DataFrame:
    limit = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of - dt.timedelta(hours=idle_hours)).cast("timestamp_ntz")
    s = _last_state(w)
    return (s.where(~F.col("finished") & F.col("last_ts").isNotNull()
                    & (F.col("last_ts") < cutoff))
            .select("service_id", F.col("_last.state_name").alias("last_state"), "last_ts",
                    hours_between(F.col("last_ts"), limit).alias("idle_hours")))


def state_sequence_anomalies(w: Warehouse) -> DataFrame:
    pairs = service_transitions(w).groupBy("service_id").agg(
        F.count_if(F.col("from_state") == F.col("to_state")).alias("self_transitions"),
        F.count_if(F.col("hours") < 0).alias("negative_gaps"))
    present = fact_states(w, ["service_id"]).select("service_id", "state_order").distinct()
    top = present.groupBy("service_id").agg(F.max("state_order").alias("_top"),
                                            F.count(F.lit(1)).alias("_present"))
    # Number of process states ranked below each state (the state catalogue is bounded).
    ranks = w["dim_state"].select("state_order").distinct()
    below = (ranks.alias("a").join(ranks.alias("b"), F.col("b.state_order") < F.col("a.state_order"),
                                   "left")
             .groupBy(F.col("a.state_order").alias("_top"))
             .agg(F.count(F.col("b.state_order")).alias("_below")))
    missing = (top.join(_b(below), "_top")
               .select("service_id", (F.col("_below") - (F.col("_present") - 1)).alias("missing_states")))
    out = pairs.join(missing, "service_id", "full").select(
        "service_id",
        F.coalesce("self_transitions", F.lit(0)).alias("self_transitions"),
        F.coalesce("negative_gaps", F.lit(0)).alias("negative_gaps"),
        F.coalesce("missing_states", F.lit(0)).cast("long").alias("missing_states"))
    return out.where((F.col("self_transitions") > 0) | (F.col("negative_gaps") > 0)
                     | (F.col("missing_states") > 0))


def delivery_time_percentiles(w: Warehouse) -> DataFrame:
    # Radix selection scans its input once per level: materialise the kept durations once.
    kept = checkpointed(delivered_services(w).select("micros"))
    q = exact_quantiles(kept, "micros", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    hours = {name: (F.col(name) / F.lit(float(MICROS_PER_HOUR))) for name in ("p50", "p90", "p99")}
    return q.select(F.col("n").alias("services"), hours["p50"].alias("p50_hours"),
                    hours["p90"].alias("p90_hours"), hours["p99"].alias("p99_hours"))


def approx_delivery_time_percentiles(w: Warehouse, accuracy: int = 100_000) -> DataFrame:
    kept = delivered_services(w)
    p = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return kept.agg(F.count(F.lit(1)).alias("services"), p.alias("_p")).select(
        "services", F.col("_p")[0].alias("p50_hours"), F.col("_p")[1].alias("p90_hours"),
        F.col("_p")[2].alias("p99_hours"))


def delivery_time_by_month(w: Warehouse) -> DataFrame:
    kept = delivered_services(w)
    return (kept.groupBy(F.year("start_ts").alias("year"), F.month("start_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("services"), _exact_mean_hours().alias("avg_hours")))


def phase_delays_by_urgency(w: Warehouse) -> DataFrame:
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    pairs = kept_phase_pairs(w).join(_b(urgency), "urgency_key", "left")
    return (pairs.groupBy("urgency_category", "phase")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("hours").alias("avg_hours")))


def on_time_rate_by_urgency(w: Warehouse) -> DataFrame:
    service_urgency = w["fact_state_change"].groupBy("service_id").agg(
        F.max("urgency_key").alias("urgency_key"))
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    kept = (delivered_services(w).join(service_urgency, "service_id")
            .join(_b(urgency), "urgency_key"))
    on_time = F.lit(False)
    cat = F.col("urgency_category")
    for category, limit in PROMISES.items():
        rule = (F.to_date("end_ts") == F.to_date("start_ts")) if limit is None \
            else (F.col("micros") <= limit * MICROS_PER_HOUR)
        on_time = F.when(cat == category, rule).otherwise(on_time)
    return (kept.groupBy("urgency_category")
            .agg(F.count(F.lit(1)).alias("services"),
                 F.count_if(on_time).alias("on_time_services"))
            .withColumn("on_time_pct", F.col("on_time_services") * 100.0 / F.col("services")))


def courier_work_sessions(w: Warehouse, gap_minutes: int = 60) -> DataFrame:
    rows = (fact_states(w, ["state_change_key", "courier_key", "service_id", "state_ts"])
            .where(F.col("state_ts").isNotNull() & (F.col("state_name") != INITIAL_STATE))
            .join(w["dim_courier"].select("courier_key", "courier_id"), "courier_key")
            .select("courier_id", "service_id", "state_ts", "state_change_key"))
    buckets = [epoch_hour(F.col("state_ts"))]
    order = [F.col("state_ts"), F.col("state_change_key")]
    paired = previous_in_sequence(rows, ["courier_id"], buckets, order, order,
                                  carry=["state_ts"])
    gap = micros_between(F.col("prev_state_ts"), F.col("state_ts"))
    starts = paired.withColumn(
        "_start", F.when(~F.col("has_prev") | (gap > gap_minutes * 60 * 1_000_000),
                         F.struct(F.col("state_ts"), F.col("state_change_key"))))
    tagged = running_max_in_sequence(starts, ["courier_id"], buckets, order,
                                     F.col("_start"), "_session")
    return (tagged.groupBy("courier_id", F.col("_session.state_ts").alias("session_start"))
            .agg(F.max("state_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("state_changes"),
                 F.count_distinct("service_id").alias("services")))


def approx_services_by_month(w: Warehouse, lg_nominal: int = 16) -> DataFrame:
    fact = w["fact_state_change"].select("date_key", "service_id").where(F.col("date_key").isNotNull())
    rows = fact.join(_b(_months(w)), "date_key").select("year", "month", "month_name",
                                                        "service_id")
    return approx_distinct_by(rows, ["year", "month", "month_name"], "service_id", lg_nominal,
                              out="services_estimate")


def approx_services_by_client_month(w: Warehouse, lg_nominal: int = 16) -> DataFrame:
    rows = (w["fact_state_change"].select("client_key", "date_key", "service_id")
            .where(F.col("date_key").isNotNull() & F.col("client_key").isNotNull())
            .join(_b(_months(w)), "date_key"))
    # Sketch per client first (the fact is keyed by client), then union the sketches of clients
    # that share a name.
    per_client = distinct_sketch_by(rows, ["client_key", "year", "month"], "service_id",
                                    lg_nominal)
    names = w["dim_client"].select("client_key", "client_name")
    return union_estimate(per_client.join(names, "client_key"), ["client_name", "year", "month"],
                          lg_nominal=lg_nominal, out="services_estimate")


def service_state_durations(w: Warehouse) -> DataFrame:
    """Per service and state it reached: the first time it entered the state, the first time it
    entered the next state it reached (by rank), and the hours between (NULL for the last state
    or an undated change).

    Rows are first reduced to one per (service, state) -- at most the number of states per
    service -- so the ordered window afterwards is small even for a standing-route service.
    """
    rows = fact_states(w, ["service_id", "state_ts"])
    entered = rows.groupBy("service_id", "state_order").agg(F.min("state_ts").alias("entered_ts"))
    nxt = Window.partitionBy("service_id").orderBy("state_order")
    timed = entered.withColumn("left_ts", F.lead("entered_ts").over(nxt))
    return (timed.join(_state_names(w, "state_order", "state_name"), "state_order")
            .select("service_id", "state_name", "entered_ts", "left_ts",
                    hours_between(F.col("entered_ts"), F.col("left_ts")).alias("hours")))


def destination_city_delivery_time(w: Warehouse) -> DataFrame:
    """Delivered services per destination city and urgency category: count, exact mean hours and
    exact median and 90th percentile (nearest rank) of the delivery hours.

    Services whose destination city or urgency is unknown are kept under a NULL city or category.
    Percentiles are found per group by radix selection, so a city holding most deliveries is still
    counted by many tasks.
    """
    attrs = (w["fact_state_change"].select("service_id", "destination_geography_key", "urgency_key")
             .groupBy("service_id")
             .agg(F.max("destination_geography_key").alias("geography_key"),
                  F.max("urgency_key").alias("urgency_key")))
    geo = w["dim_geography"].select("geography_key", "city_id", "city", "department")
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    kept = checkpointed(
        delivered_services(w).join(attrs, "service_id")
        .join(_b(geo), "geography_key", "left").join(_b(urgency), "urgency_key", "left")
        .select("city_id", "city", "department", "urgency_category", "micros"))
    keys = ["city_id", "city", "department", "urgency_category"]
    means = kept.groupBy(*keys).agg(_exact_mean_hours().alias("avg_hours"))
    q = exact_quantiles(kept, "micros", {"p50": 0.5, "p90": 0.9}, group=keys)
    hours = {name: F.col(name) / F.lit(float(MICROS_PER_HOUR)) for name in ("p50", "p90")}
    cond = [q[k].eqNullSafe(means[k]) for k in keys]
    return q.join(means, cond).select(
        *[q[k] for k in keys], q["n"].alias("services"), means["avg_hours"],
        hours["p50"].alias("p50_hours"), hours["p90"].alias("p90_hours"))


def courier_idle_gaps(w: Warehouse) -> DataFrame:
    """Idle time of couriers within a working day: at each assignment, the time since the courier was
    through with all services assigned before, kept when both fall on the same calendar day.

    Per courier and day: the number of idle gaps, their total, mean and longest hours, and the
    number of assignments taken while an earlier service was still going on (overlaps, not idle).
    A service's assignment and completion are the first times it entered those states; one that is
    never completed keeps its courier busy to the end of the day of its last state change. Services
    are ordered inside (courier, hour) buckets stitched in order, so a courier with a large share
    of all services is spread over many tasks.
    """
    rows = fact_states(w, ["service_id", "courier_key", "state_ts"])
    done = F.min(F.when(F.col("state_name") == TERMINAL_STATE, F.col("state_ts")))
    day_end = (F.date_add(F.to_date(F.max("state_ts")), 1)).cast("timestamp_ntz")
    per_service = (rows.where(F.col("courier_key").isNotNull() & (F.col("courier_key") > 0))
                   .groupBy("courier_key", "service_id")
                   .agg(F.min(F.when(F.col("state_order") == 2, F.col("state_ts")))
                        .alias("assigned_ts"),
                        F.coalesce(done, day_end).alias("busy_until"))
                   .where(F.col("assigned_ts").isNotNull()))
    paired = running_max_in_sequence(per_service, ["courier_key"], [epoch_hour(F.col("assigned_ts"))],
                                     [F.col("assigned_ts"), F.col("service_id")], F.col("busy_until"),
                                     "free_ts", with_own=False)
    gap = micros_between(F.col("free_ts"), F.col("assigned_ts"))
    same_day = (gap < 0) | (F.to_date("free_ts") == F.to_date("assigned_ts"))
    days = (paired.where(same_day)
            .select("courier_key", F.to_date("assigned_ts").alias("full_date"),
                    F.when(gap >= 0, gap).alias("idle_micros"),
                    (gap < 0).alias("overlap"))
            .groupBy("courier_key", "full_date")
            .agg(F.count("idle_micros").alias("idle_gaps"),
                 F.sum(F.col("idle_micros").cast("decimal(38,0)")).alias("_total"),
                 F.max("idle_micros").alias("_longest"),
                 F.count_if("overlap").alias("overlapping_assignments")))
    per_hour = F.lit(float(MICROS_PER_HOUR))
    couriers = w["dim_courier"].select("courier_key", "courier_id")
    return days.join(couriers, "courier_key").select(
        "courier_id", "full_date", "idle_gaps",
        (F.col("_total").cast("double") / per_hour).alias("total_idle_hours"),
        ((F.col("_total") / F.col("idle_gaps")).cast("double") / per_hour)
        .alias("avg_idle_hours"),
        (F.col("_longest") / per_hour).alias("max_idle_hours"),
        "overlapping_assignments")
