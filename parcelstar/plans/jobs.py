"""Job functions: each takes a session and the folder of the source tables and returns the
DataFrame of one warehouse table, report or operation. They are what a scheduler or notebook
calls; the logic lives in the builder and report modules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_sources
from . import reports
from . import warehouse as wh
from . import conformance, delays, etl, forecast, history, incidents, model, process, quality, regions, segments, staging
from ..streaming import jobs as stream_jobs
from ..session import new_work_dir, stored
from .materialize import exact_time_fact_for, warehouse_for, warehouse_root_for

#: When the dimension history is loaded by default.
YEARLY_LOADS = tuple(dt.datetime(year, 1, 1) for year in range(2023, 2027))


def _warehouse(spark: SparkSession, source_dir: str, exact_time: bool = False):
    src = read_sources(spark, source_dir)
    dims = wh.build_dimensions(src)
    fact = wh.fact_state_change(src, dims, exact_time=exact_time)
    return src, dims, fact


# ---------------------------------------------------------------- warehouse tables

def state_change_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.state_change_context(read_sources(spark, source_dir))


def fact_state_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir)[2]


def fact_state_change_exact_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir, exact_time=True)[2]


def dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_client(read_sources(spark, source_dir))


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_geography(read_sources(spark, source_dir))


def dim_site(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    return wh.dim_site(src, wh.dim_client(src), wh.dim_geography(src))


def dim_courier(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_courier(read_sources(spark, source_dir))


def dim_urgency(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_urgency(read_sources(spark, source_dir))


def dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_state(read_sources(spark, source_dir))


def dim_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_incident(read_sources(spark, source_dir))


def courier_usual_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.courier_usual_vehicle(read_sources(spark, source_dir))


def latest_incident_per_service(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    known = src["services"].select("service_id")
    return (wh.latest_incident(src).join(known, "service_id", "left_semi")
            .select("service_id", "incident_id", "incident_type_id", "reported_at",
                    "incident_count"))


# ---------------------------------------------------------------- reports

def over_warehouse(report: Callable[[dict[str, DataFrame]], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that answers ``report`` over the warehouse of a source folder."""
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(warehouse_for(spark, source_dir))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


services_by_month = over_warehouse(reports.services_by_month)
requests_by_weekday = over_warehouse(reports.requests_by_weekday)
requests_by_hour = over_warehouse(reports.requests_by_hour)
services_by_client_month = over_warehouse(reports.services_by_client_month)
client_month_matrix = over_warehouse(reports.client_month_matrix)
client_month_density = over_warehouse(reports.client_month_density)
top_couriers = over_warehouse(reports.top_couriers)
top_sites = over_warehouse(reports.top_sites)
average_delivery_time = over_warehouse(reports.average_delivery_time)
phase_delays = over_warehouse(reports.phase_delays)
incident_frequency = over_warehouse(reports.incident_frequency)
client_coverage = over_warehouse(reports.client_coverage)
top_sites_per_client = over_warehouse(reports.top_sites_per_client)
busy_couriers_by_hour = over_warehouse(reports.busy_couriers_by_hour)
accumulating_snapshot = over_warehouse(reports.accumulating_snapshot)
top_routes = over_warehouse(reports.top_routes)
requests_by_weekday_hour = over_warehouse(reports.requests_by_weekday_hour)
requests_by_day_part = over_warehouse(reports.requests_by_day_part)
top_couriers_per_month = over_warehouse(reports.top_couriers_per_month)
monthly_kpis = over_warehouse(reports.monthly_kpis)
client_scorecard = over_warehouse(reports.client_scorecard)
courier_scorecard = over_warehouse(reports.courier_scorecard)
courier_daily_workload = over_warehouse(reports.courier_daily_workload)
demand_by_destination_city_month = over_warehouse(reports.demand_by_destination_city_month)
site_activity_by_month = over_warehouse(reports.site_activity_by_month)
client_monthly_cohorts = over_warehouse(reports.client_monthly_cohorts)
current_service_status = over_warehouse(reports.current_service_status)
stuck_services = over_warehouse(reports.stuck_services)
state_sequence_anomalies = over_warehouse(reports.state_sequence_anomalies)


def service_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.service_transitions(warehouse_for(spark, source_dir)).drop("urgency_key")


service_lifecycle = over_warehouse(reports.service_lifecycle)
delivery_time_percentiles = over_warehouse(reports.delivery_time_percentiles)
approx_delivery_time_percentiles = over_warehouse(reports.approx_delivery_time_percentiles)
delivery_time_by_month = over_warehouse(reports.delivery_time_by_month)
phase_delays_by_urgency = over_warehouse(reports.phase_delays_by_urgency)
on_time_rate_by_urgency = over_warehouse(reports.on_time_rate_by_urgency)
courier_work_sessions = over_warehouse(reports.courier_work_sessions)
approx_services_by_month = over_warehouse(reports.approx_services_by_month)
approx_services_by_client_month = over_warehouse(reports.approx_services_by_client_month)


def requests_by_hour_exact_time(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse_for(spark, source_dir)
    return reports.requests_by_hour(w, fact=exact_time_fact_for(spark, source_dir))


# ---------------------------------------------------------------- stored tables

def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh folder of the work area; (table_name, row_count)."""
    return etl.build_warehouse(read_sources(spark, source_dir),
                               new_work_dir(spark, "warehouse"))


def run_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business questions over the stored warehouse, each stored; (report, row_count)."""
    return etl.run_reports(spark, warehouse_root_for(spark, source_dir),
                           new_work_dir(spark, "reports"))


def write_fact_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    started = dt.datetime.now().replace(microsecond=0)
    w = warehouse_for(spark, source_dir)
    return etl.write_fact_by_period(w["fact_state_change"], w["dim_date"],
                                    new_work_dir(spark, "fact_by_period"), started)


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One load of everything present now into a fresh fact folder."""
    return etl.incremental_fact_load(read_sources(spark, source_dir),
                                     new_work_dir(spark, "incremental_fact"))


#: The default ad-hoc statement: distinct services per month over the stored star schema.
DEFAULT_WAREHOUSE_SQL = """
SELECT d.year, d.month, d.month_name, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name
"""


def warehouse_sql(spark: SparkSession, source_dir: str,
                  statement: str = DEFAULT_WAREHOUSE_SQL) -> DataFrame:
    """Run Spark SQL over the stored star schema, each table registered as a view by its name."""
    for name, df in warehouse_for(spark, source_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


# ---------------------------------------------------------------- feed validation and quality

def stage_state_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleaned events and the quarantined ones; returns the cleaned table."""
    folder = new_work_dir(spark, "staging")
    return staging.stage_state_events(read_sources(spark, source_dir), f"{folder}/state_events",
                                      f"{folder}/quarantine")[0]


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staged_events(staging.classify_events(read_sources(spark, source_dir)))


def quarantined_state_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.quarantined_events(staging.classify_events(read_sources(spark, source_dir)))


def late_arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.late_arrivals_by_day(_staged(spark, source_dir))


def service_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    return staging.service_status_as_of(_staged(spark, source_dir), src["codes"])


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_constraints(read_sources(spark, source_dir),
                                     warehouse_for(spark, source_dir))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_profile(read_sources(spark, source_dir))


def incident_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return incidents.incident_counts_by_type(read_sources(spark, source_dir))


def incident_rate_by_courier(spark: SparkSession, source_dir: str) -> DataFrame:
    return incidents.incident_rate_by_courier(read_sources(spark, source_dir))


service_backlog_by_day = over_warehouse(process.service_backlog_by_day)
service_paths = over_warehouse(process.service_paths)
client_segment_behaviour = over_warehouse(segments.client_segment_behaviour)
process_conformance = over_warehouse(conformance.process_conformance)
delay_sources = over_warehouse(delays.delay_sources)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly requests per client segment beside their forecast, from stored monthly counts."""
    return forecast.demand_forecast(stored(forecast.monthly_requests(warehouse_for(spark, source_dir)), "monthly_requests"))


def incident_delay_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.incident_delay_impact(warehouse_for(spark, source_dir), read_sources(spark, source_dir)["incidents"])


def services_by_period_and_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct services at all levels of the calendar and of geography, from stored services per month and city."""
    w = warehouse_for(spark, source_dir)
    active = regions.store_active_services(w, new_work_dir(spark, "active_services"))
    return regions.services_by_period_and_region(active, w["dim_geography"])


def _change_log(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def incident_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return incidents.incident_durations(read_sources(spark, source_dir)["incidents"],
                                        _change_log(spark, source_dir, "incident_updates"))


def courier_incident_handling(spark: SparkSession, source_dir: str) -> DataFrame:
    return incidents.courier_incident_handling(incident_durations(spark, source_dir),
                                               _change_log(spark, source_dir, "incident_updates"))


def courier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the couriers, stored."""
    src = read_sources(spark, source_dir)
    return stored(history.courier_versions(src["couriers"], src["accounts"], _change_log(spark, source_dir, "account_history"),
                                           src["services"], wh.vehicle_names(src["codes"])), "courier_history")


def site_and_courier_history(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """All versions of the sites and of the couriers, both stored."""
    sites = read_sources(spark, source_dir)["sites"]
    versions = history.site_versions(sites, _change_log(spark, source_dir, "site_history"))
    return stored(versions, "site_history"), courier_history(spark, source_dir)


def site_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the sites; those of the couriers are stored beside them."""
    return site_and_courier_history(spark, source_dir)[0]


def fact_state_change_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with the site and courier versions and the client's name and industry at the time of each change."""
    src = read_sources(spark, source_dir)
    sites, couriers = site_and_courier_history(spark, source_dir)
    clients = history.value_periods(src["companies"], _change_log(spark, source_dir, "company_history"), "company_id",
                                    ["name", "sector"])
    return history.fact_as_of(warehouse_for(spark, source_dir)["fact_state_change"], src, stored(clients, "client_periods"),
                              sites, couriers)


def dimension_history(spark: SparkSession, source_dir: str, loads: tuple[dt.datetime, ...] = YEARLY_LOADS) -> DataFrame:
    """History of the client, site and courier dimensions as a series of loads sees them: each load is
    merged into the stored history, which keeps the versions that it replaces."""
    companies, past = read_sources(spark, source_dir)["companies"], _change_log(spark, source_dir, "company_history")
    sites, couriers = site_and_courier_history(spark, source_dir)
    root = new_work_dir(spark, "dimension_history")
    seen = {"dim_client": lambda instant: history.clients_at(companies, past, instant),
            "dim_site": lambda instant: history.valid_at(sites, instant),
            "dim_courier": lambda instant: history.valid_at(couriers, instant)}

    def merged(name: str) -> DataFrame:
        for instant in loads:
            found = history.apply_snapshot(spark, root, name, seen[name](instant), instant)
        return found

    # The dimensions don't depend on each other.
    with ThreadPoolExecutor(max_workers=len(seen)) as pool:
        return history.merged_history(dict(zip(seen, pool.map(merged, seen))))


# ---------------------------------------------------------------- streams

stream_fact_state_change = stream_jobs.stream_fact_state_change
stream_hourly_state_counts = stream_jobs.stream_hourly_state_counts
stream_services_by_month = stream_jobs.stream_services_by_month
stream_open_services = stream_jobs.stream_open_services
stream_incident_alerts = stream_jobs.stream_incident_alerts


# ---------------------------------------------------------------- model

def delivery_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.delivery_delay_model(warehouse_for(spark, source_dir))


service_state_durations = over_warehouse(reports.service_state_durations)
destination_city_delivery_time = over_warehouse(reports.destination_city_delivery_time)
courier_idle_gaps = over_warehouse(reports.courier_idle_gaps)
