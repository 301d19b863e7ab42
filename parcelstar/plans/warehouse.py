"""The star schema: nine dimensions and the transactional fact of state changes.

Every builder is a lazy DataFrame transformation of the source tables (a mapping from table name
to DataFrame). Plan shape of the fact, the only table that grows with the event volume:

1. the service-level attributes (site, destination, latest incident) and every service-level
   surrogate key are resolved on ``services`` -- several times fewer rows than events;
2. events are deduplicated and numbered in event-id order while they are still narrow, by bucketed
   offsets, never in one task;
3. they meet the keyed services in one equi-join on ``service_id`` (adaptive execution splits the
   partition of a hot service);
4. date, time and state keys come from bounded dimensions (arithmetic for the generated calendar
   and clock, a broadcast for states).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import date_attributes, day_part
from ..functions.text import concat_label, keyword_category
from ..functions.timeparse import combine_date_time, is_whole_minute, minute_of_day_key
from ..operators.keys import distinct_key, ordered_key, sequential_key
from ..operators.lookups import add_special_member, lookup_key
from ..operators.selection import most_frequent_per_key
from ..session import stored

Tables = Mapping[str, DataFrame]

#: Calendar covered by the date dimension (inclusive).
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

COUNTRY = "Colombia"
NO_VEHICLE = "No asignado"
# The special incident member for services without incidents (key 1).
NO_INCIDENT = {"incident_key": 1, "incident_type_id": -1,
               "incident_description": "Sin Novedad", "incident_category": "Ninguna"}
INCIDENT_CATEGORY = "General"
UNASSIGNED_KEY = -1

FACT_COLUMNS = ["state_change_key", "date_key", "time_key", "client_key", "origin_site_key",
                "destination_geography_key", "courier_key", "state_key", "urgency_key",
                "incident_key", "service_id", "destination_address", "state_ts", "state_count"]

DIMENSIONS = ["dim_date", "dim_time", "dim_client", "dim_geography", "dim_site", "dim_courier",
              "dim_urgency", "dim_state", "dim_incident"]


def _catalog(codes: DataFrame, catalog: str) -> DataFrame:
    return codes.where(F.col("catalog") == F.lit(catalog))


# ---------------------------------------------------------------- generated dimensions

def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of ``[start, end]``, keyed 1.. from ``start``."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days)
            .select((F.col("id") + 1).alias("date_key"), d.alias("full_date"))
            .select("date_key", "full_date", *date_attributes(F.col("full_date"))))


def date_key_of(date_col, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """The calendar key of a date (``days since start + 1``), NULL outside the calendar."""
    inside = date_col.between(F.lit(start), F.lit(end))
    return F.when(inside, (F.datediff(date_col, F.lit(start)) + 1).cast("long"))


def dim_time(spark: SparkSession) -> DataFrame:
    """The 1,440 minutes of a day, keyed ``hour * 60 + minute + 1``."""
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return spark.range(1440).select(
        (F.col("id") + 1).alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("full_time"),
        hour.alias("hour"), minute.alias("minute"), day_part(hour).alias("day_part"))


# ---------------------------------------------------------------- source dimensions

def dim_client(src: Tables) -> DataFrame:
    companies = src["companies"].select(F.col("company_id").alias("client_id"),
                                        F.col("name").alias("client_name"),
                                        F.col("sector").alias("industry"))
    return sequential_key(companies, "client_id", "client_key")


def dim_geography(src: Tables) -> DataFrame:
    cities = src["cities"].select("city_id", F.col("name").alias("city"), "department_id")
    departments = src["departments"].select("department_id", F.col("name").alias("department"))
    geo = (cities.join(F.broadcast(departments), "department_id")
           .select("city_id", "city", "department", F.lit(COUNTRY).alias("country")))
    # Cities are a fixed catalogue, so one ordered window is bounded.
    return ordered_key(geo, [F.col("city_id")], "geography_key")


def dim_site(src: Tables, client: DataFrame, geography: DataFrame) -> DataFrame:
    sites = src["sites"].select("site_id", F.col("name").alias("site_name"), "company_id",
                                "address", "city_id")
    sites = lookup_key(sites, client, "company_id", "client_id", "client_key")
    sites = lookup_key(sites, geography, "city_id", "city_id", "geography_key",
                       on_miss=UNASSIGNED_KEY, broadcast=True)
    keyed = sequential_key(sites.select("site_id", "site_name", "client_key", "address",
                                        "geography_key"), "site_id", "site_key")
    return keyed


def vehicle_names(codes: DataFrame) -> DataFrame:
    return _catalog(codes, "vehicle_type").select(
        F.col("code").alias("vehicle_type_id"), F.col("name").alias("vehicle_name"))


def courier_usual_vehicle(src: Tables) -> DataFrame:
    """Per courier the vehicle type used by most of its services (ties to the lowest id), with its
    service count and name."""
    usual = most_frequent_per_key(src["services"], "courier_id", "vehicle_type_id", "services")
    return (usual.join(F.broadcast(vehicle_names(src["codes"])), "vehicle_type_id", "left")
            .select("courier_id", "vehicle_type_id", "services", "vehicle_name"))


def dim_courier(src: Tables) -> DataFrame:
    accounts = src["accounts"].select("account_id", "first_name", "last_name")
    couriers = src["couriers"].select("courier_id", "account_id").join(accounts, "account_id")
    usual = courier_usual_vehicle(src).select("courier_id", "vehicle_name")
    named = couriers.join(usual, "courier_id", "left").select(
        "courier_id",
        concat_label(F.col("first_name"), " ", F.col("last_name")).alias("courier_name"),
        F.coalesce(F.col("vehicle_name"), F.lit(NO_VEHICLE)).alias("vehicle_type"))
    return sequential_key(named, "courier_id", "courier_key")


def dim_urgency(src: Tables) -> DataFrame:
    types = _catalog(src["codes"], "service_type").select(
        F.col("code").alias("service_type_id"), F.col("name").alias("urgency_description"),
        keyword_category(F.col("name")).alias("urgency_category"))
    return ordered_key(types, [F.col("service_type_id")], "urgency_key")


def dim_state(src: Tables) -> DataFrame:
    states = _catalog(src["codes"], "state").select(F.col("code").alias("state_order"),
                                                    F.col("name").alias("state_name"))
    return ordered_key(states, [F.col("state_order")], "state_key")


def dim_incident(src: Tables) -> DataFrame:
    types = _catalog(src["codes"], "incident_type").select(
        F.col("code").alias("incident_type_id"), F.col("name").alias("incident_description"),
        F.lit(INCIDENT_CATEGORY).alias("incident_category"))
    keyed = ordered_key(types, [F.col("incident_type_id")], "incident_key")
    keyed = keyed.withColumn("incident_key", F.col("incident_key") + 1)
    return add_special_member(keyed, NO_INCIDENT)


# ---------------------------------------------------------------- context and fact

def unique_events(src: Tables) -> DataFrame:
    """State events with repeated deliveries removed (rows equal in event_id are copies)."""
    return src["state_events"].dropDuplicates(["event_id"])


def latest_incident(src: Tables) -> DataFrame:
    """Per service its latest incident: greatest reported_at with NULL counting as latest, ties to
    the greater type (NULL lowest); also the service's incident count."""
    inc = src["incidents"].where(F.col("service_id").isNotNull())
    order = [F.col("reported_at").isNull().alias("_undated"), "reported_at", "incident_type_id", "incident_id"]
    best = inc.groupBy("service_id").agg(F.max(F.struct(*order)).alias("_best"), F.count(F.lit(1)).alias("incident_count"))
    return best.select("service_id", "_best.incident_id", "_best.incident_type_id", "_best.reported_at", "incident_count")


def service_context(src: Tables) -> DataFrame:
    """Services with the requesting user's site, the destination and the latest incident type."""
    users = src["app_users"].select("user_id", F.col("site_id").alias("origin_site_id"))
    dest = src["destinations"].select("destination_id",
                                      F.col("city_id").alias("destination_city_id"),
                                      F.col("address").alias("destination_address"))
    incident = latest_incident(src).select("service_id", "incident_type_id")
    return (src["services"]
            .select("service_id", "company_id", "user_id", "courier_id", "destination_id",
                    "service_type_id")
            .join(users, "user_id", "left")
            .join(dest, "destination_id", "left")
            .join(incident, "service_id", "left"))


def state_change_context(src: Tables) -> DataFrame:
    """Each distinct state event of a known service with its service-level context."""
    services = service_context(src)
    return (unique_events(src).select("event_id", "service_id", "state_id", "event_date",
                                      "event_time")
            .join(services, "service_id")
            .select("event_id", "service_id", "state_id", "event_date", "event_time",
                    "company_id", "courier_id", "service_type_id", "origin_site_id",
                    "destination_city_id", "destination_address", "incident_type_id"))


class Dimensions(dict):
    """The nine dimensions by name."""


def build_dimensions(src: Tables) -> Dimensions:
    spark = src["codes"].sparkSession
    dims = Dimensions()
    dims["dim_date"] = dim_date(spark)
    dims["dim_time"] = dim_time(spark)
    dims["dim_client"] = dim_client(src)
    dims["dim_geography"] = dim_geography(src)
    dims["dim_site"] = dim_site(src, dims["dim_client"], dims["dim_geography"])
    dims["dim_courier"] = dim_courier(src)
    dims["dim_urgency"] = dim_urgency(src)
    dims["dim_state"] = dim_state(src)
    dims["dim_incident"] = dim_incident(src)
    return dims


def keyed_services(src: Tables, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Services with every service-level surrogate key resolved (one row per service).

    The same as :func:`with_service_keys` of :func:`service_context`, but users and destinations get their keys
    first, and services take up the wide address last, so that less is moved where the dimensions are large."""
    users = lookup_key(src["app_users"].select("user_id", "site_id"), dims["dim_site"], "site_id", "site_id", "site_key",
                       out="origin_site_key").drop("site_id")
    places = src["destinations"].select("destination_id", "city_id", F.col("address").alias("destination_address"))
    places = lookup_key(places, dims["dim_geography"], "city_id", "city_id", "geography_key",
                        out="destination_geography_key", broadcast=True).drop("city_id")
    incidents = lookup_key(latest_incident(src).select("service_id", "incident_type_id"), dims["dim_incident"],
                           "incident_type_id", "incident_type_id", "incident_key", broadcast=True).drop("incident_type_id")
    s = src["services"].select("service_id", "company_id", "user_id", "courier_id", "destination_id", "service_type_id")
    s = lookup_key(s, dims["dim_urgency"], "service_type_id", "service_type_id", "urgency_key",
                   on_miss=UNASSIGNED_KEY, broadcast=True).drop("service_type_id")
    s = lookup_key(s, dims["dim_client"], "company_id", "client_id", "client_key").drop("company_id")
    s = lookup_key(s, dims["dim_courier"], "courier_id", "courier_id", "courier_key", on_miss=UNASSIGNED_KEY).drop("courier_id")
    s = s.join(users, "user_id", "left").join(places, "destination_id", "left").join(incidents, "service_id", "left")
    return s.select("service_id", "client_key", "origin_site_key", "destination_geography_key", "courier_key", "urgency_key",
                    F.coalesce("incident_key", F.lit(NO_INCIDENT["incident_key"]).cast("long")).alias("incident_key"),
                    "destination_address")


def with_service_keys(s: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Surrogate keys for the natural ids of services."""
    s = lookup_key(s, dims["dim_client"], "company_id", "client_id", "client_key")
    s = lookup_key(s, dims["dim_site"], "origin_site_id", "site_id", "site_key",
                   out="origin_site_key")
    s = lookup_key(s, dims["dim_geography"], "destination_city_id", "city_id", "geography_key",
                   out="destination_geography_key", broadcast=True)
    s = lookup_key(s, dims["dim_courier"], "courier_id", "courier_id", "courier_key",
                   on_miss=UNASSIGNED_KEY)
    s = lookup_key(s, dims["dim_urgency"], "service_type_id", "service_type_id", "urgency_key",
                   on_miss=UNASSIGNED_KEY, broadcast=True)
    s = lookup_key(s, dims["dim_incident"], "incident_type_id", "incident_type_id",
                   "incident_key", on_miss=NO_INCIDENT["incident_key"], broadcast=True)
    return s.select("service_id", "client_key", "origin_site_key", "destination_geography_key",
                    "courier_key", "urgency_key", "incident_key", "destination_address")


def fact_state_change(src: Tables, dims: Mapping[str, DataFrame] | None = None,
                      exact_time: bool = False, with_on_minute: bool = False) -> DataFrame:
    """One row per distinct event of a known service with the keys of all nine dimensions.

    ``exact_time`` gives a time key only to times exactly on a minute (an exact match against a
    per-minute dimension) instead of truncating seconds. ``with_on_minute`` adds a column that tells such times.
    """
    dims = dims if dims is not None else build_dimensions(src)
    events = numbered_events(src["state_events"], src["services"])
    keep = ("state_change_key", *(["on_minute"] if with_on_minute else []))
    rows = event_keys(events.join(keyed_services(src, dims), "service_id"), dims["dim_state"], exact_time=exact_time, keep=keep)
    return rows.select(*FACT_COLUMNS, *keep[1:])


def of_known_services(events: DataFrame, services: DataFrame) -> DataFrame:
    """The events whose service is among ``services``. Few services are unknown, and looking for these moves no events."""
    unknown = events.select("service_id").distinct().join(services.select("service_id"), "service_id", "left_anti")
    return events.where(F.col("service_id").isNotNull()).join(stored(unknown, "unknown_services"), "service_id", "left_anti")


def numbered_events(events: DataFrame, services: DataFrame) -> DataFrame:
    """The distinct events of known services with their ``state_change_key``, in order of event ids."""
    events = events.select("event_id", "service_id", "state_id", "event_date", "event_time")
    return distinct_key(of_known_services(events, services), "event_id", "state_change_key")


def event_keys(rows: DataFrame, states: DataFrame, exact_time: bool = False,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Event-level keys of events already joined to their keyed service: date, time and state
    keys, the state timestamp and the counter (used by the batch and the streaming fact). The
    columns ``keep`` come along."""
    rows = lookup_key(rows, states, "state_id", "state_order", "state_key", broadcast=True)
    rows = rows.withColumn("on_minute", is_whole_minute(F.col("event_time")))
    return rows.select(
        "event_id",
        date_key_of(F.col("event_date")).alias("date_key"),
        minute_of_day_key(F.col("event_time"), whole_minute_only=exact_time).alias("time_key"),
        "client_key", "origin_site_key", "destination_geography_key", "courier_key", "state_key",
        "urgency_key", "incident_key", "service_id", "destination_address",
        combine_date_time(F.col("event_date"), F.col("event_time")).alias("state_ts"),
        F.lit(1).alias("state_count"), *keep)


def build_warehouse_tables(src: Tables, exact_time: bool = False) -> dict[str, DataFrame]:
    """All ten warehouse tables as lazy DataFrames (the fact resolved against these dimensions)."""
    dims = build_dimensions(src)
    tables = dict(dims)
    tables["fact_state_change"] = fact_state_change(src, dims, exact_time=exact_time)
    return tables
