"""Stored client, site and courier dimensions that change over time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import concat_label
from ..operators.history import scd2_merge, upsert_dimension
from ..operators.keys import DEFAULT_BUCKET_BITS
from ..operators.periods import valid_at_each
from ..operators.sequences import previous_in_sequence, running_max_in_sequence, running_sum_in_sequence
from ..session import stored
from ..sources.store import TableStore
from .warehouse import NO_VEHICLE, UNASSIGNED_KEY, Tables

#: Type-2 tracked attributes of each changing dimension. Other tables are referred to by their own ids:
#: surrogate keys may change in a full refresh.
TRACKED = {
    "dim_client": ("client_id", "client_key", ["client_name", "industry"]),
    "dim_site": ("site_id", "site_key", ["site_name", "address", "company_id", "city_id"]),
    "dim_courier": ("courier_id", "courier_key", ["courier_name", "vehicle_type"]),
}

MERGED_COLUMNS = {"name": "string", "industry": "string", "address": "string", "company_id": "long", "city_id": "long",
                  "vehicle_type": "string"}


def client_rows(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("company_id").alias("client_id"),
                            F.col("name").alias("client_name"),
                            F.col("sector").alias("industry"))


def upsert_clients(spark: SparkSession, root: str, companies: DataFrame) -> DataFrame:
    """Merge the current companies into the client dimension stored under ``root`` and store the
    result as the new version; returns the stored dimension."""
    store = TableStore(spark, root)
    merged = upsert_dimension(store.read("dim_client"), client_rows(companies), "client_id",
                              "client_key")
    version = store.new_version()
    store.write(version, "dim_client", merged.select("client_key", "client_id", "client_name",
                                                     "industry"))
    store.publish(version)
    return store.read("dim_client")


def value_periods(now: DataFrame, past: DataFrame, entity: str, tracked: list[str]) -> DataFrame:
    """``entity``, ``v`` (a struct of the tracked values), ``valid_from`` and ``valid_to`` for every period in
    which an entity's values stayed the same.

    ``past`` holds the values that applied until ``replaced_at``, ``now`` the present ones. Neighbouring
    rows with equal values are one period; of rows replaced at the same instant the one with the lowest
    ``change_id`` counts."""
    values = F.struct(*tracked)
    old = past.groupBy(entity, F.col("replaced_at").alias("until")).agg(F.min_by(values, "change_id").alias("v"))
    current = now.select(entity, F.lit(None).cast("timestamp_ntz").alias("until"), values.alias("v"))
    ordered = Window.partitionBy(entity).orderBy(F.col("until").asc_nulls_last())
    every = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = old.unionByName(current).select(
        "*", F.lag("until").over(ordered).alias("valid_from"), F.last("until").over(every).alias("_end"),
        F.row_number().over(ordered).alias("_n"), F.lag("v").over(ordered).alias("_before"))
    starts = rows.where((F.col("_n") == 1) | ~F.col("v").eqNullSafe(F.col("_before")))
    next_start = F.lead("valid_from").over(Window.partitionBy(entity).orderBy("_n"))
    return starts.select(entity, "v", "valid_from", F.coalesce(next_start, "_end").alias("valid_to"))


def _numbered(versions: DataFrame, entity: str, key: str) -> DataFrame:
    """Versions with ``key`` = 1..N by entity, then time, and ``is_current``."""
    versions = stored(versions, "versions")
    counts = versions.groupBy(entity).agg(F.count("*").alias("_n"))
    ends = running_sum_in_sequence(counts, [], [F.shiftright(entity, DEFAULT_BUCKET_BITS)], [F.col(entity)], "_n", "_end")
    at = F.row_number().over(Window.partitionBy(entity).orderBy("valid_from"))
    keyed = versions.withColumn("_at", at).join(ends, entity)
    return keyed.select((F.col("_end") - F.col("_n") + F.col("_at")).alias(key), *versions.columns,
                        F.col("valid_to").isNull().alias("is_current"))


def site_versions(sites: DataFrame, site_history: DataFrame) -> DataFrame:
    """Every version of a site's name, address, company and city with the period in which it was valid."""
    periods = value_periods(sites, site_history, "site_id", ["name", "address", "company_id", "city_id"])
    return _numbered(periods.select("site_id", F.col("v.name").alias("site_name"), "v.address", "v.company_id",
                                    "v.city_id", "valid_from", "valid_to"), "site_id", "site_key")


def usual_vehicle_changes(services: DataFrame) -> DataFrame:
    """``courier_id``, ``at`` and ``vehicle_type_id`` whenever the vehicle type used by most of a courier's
    services so far changes (ties to the lowest id). Undated services count from the start, ``at`` null.

    Running counts only grow, so the leader at any time is the greatest (count, vehicle) seen until then."""
    day = F.coalesce(F.unix_date(F.to_date("at")), F.lit(-(1 << 31)))
    used = (services.where("courier_id is not null and vehicle_type_id is not null")
            .groupBy("courier_id", "vehicle_type_id", F.col("requested_at").alias("at")).agg(F.count("*").alias("_used")))
    counted = running_sum_in_sequence(used, ["courier_id", "vehicle_type_id"], [day], [F.col("at")], "_used", "_n")
    best = counted.groupBy("courier_id", "at").agg(
        F.max(F.struct("_n", (-F.col("vehicle_type_id")).alias("_v"))).alias("_top"))
    led = running_max_in_sequence(best, ["courier_id"], [day], [F.col("at")], F.col("_top"), "_lead").select(
        "courier_id", "at", (-F.col("_lead._v")).alias("vehicle_type_id"))
    before = previous_in_sequence(led, ["courier_id"], [day], [F.col("at")], [F.col("at")], ["vehicle_type_id"])
    return before.where(~F.col("has_prev") | (F.col("vehicle_type_id") != F.col("prev_vehicle_type_id"))).select(
        "courier_id", "at", "vehicle_type_id")


def courier_versions(couriers: DataFrame, accounts: DataFrame, account_history: DataFrame, services: DataFrame,
                     vehicle_names: DataFrame) -> DataFrame:
    """Every version of a courier's name and usual vehicle with the period in which it was valid.

    The name is that of the courier's account at the time; while there is no account there is no version.
    ``vehicle_names`` is the catalogue of vehicle types (``vehicle_type_id``, ``vehicle_name``)."""
    periods = value_periods(accounts, account_history, "account_id", ["first_name", "last_name"])
    named = couriers.select("courier_id", "account_id").join(periods, "account_id")
    label = F.struct(F.lit(True).alias("known"), concat_label(F.col("v.first_name"), " ", F.col("v.last_name")).alias("name"))
    gone = F.struct(F.lit(False).alias("known"), F.lit(None).cast("string").alias("name"))
    starts = named.select("courier_id", F.col("valid_from").alias("at"), label.alias("who"))
    # Periods of an account follow each other, so only the last one can end without a next.
    ends = named.groupBy("courier_id").agg(F.max("valid_to").alias("at"), F.bool_or(F.col("valid_to").isNull()).alias("_open"))
    names = starts.unionByName(ends.where("not _open").select("courier_id", "at", gone.alias("who")))
    vehicles = usual_vehicle_changes(services).join(F.broadcast(vehicle_names), "vehicle_type_id", "left").select(
        "courier_id", "at", F.coalesce("vehicle_name", F.lit(NO_VEHICLE)).alias("vehicle"))
    moments = names.unionByName(vehicles, allowMissingColumns=True).groupBy("courier_id", "at").agg(
        F.max("who").alias("who"), F.max("vehicle").alias("vehicle"))
    by_time = Window.partitionBy("courier_id").orderBy("at")
    state = moments.select(
        "courier_id", "at", F.last("who", ignorenulls=True).over(by_time).alias("who"),
        F.coalesce(F.last("vehicle", ignorenulls=True).over(by_time), F.lit(NO_VEHICLE)).alias("vehicle"))
    values = F.when(F.col("who.known"), F.struct("who.name", "vehicle"))
    changed = state.withColumn("v", values).withColumns({
        "_before": F.lag("v").over(by_time), "_n": F.row_number().over(by_time)}).where(
        (F.col("_n") == 1) | ~F.col("v").eqNullSafe(F.col("_before")))
    versions = changed.withColumn("valid_to", F.lead("at").over(by_time)).where("v is not null").select(
        "courier_id", F.col("v.name").alias("courier_name"), F.col("v.vehicle").alias("vehicle_type"),
        F.col("at").alias("valid_from"), "valid_to")
    return _numbered(versions, "courier_id", "courier_key")


def valid_at(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The versions whose period holds ``instant``."""
    t = F.lit(instant).cast("timestamp_ntz")
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= t))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def clients_at(companies: DataFrame, company_history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The companies not created after ``instant``, with their name and industry of that time. A company that
    only the change log still has is seen until its last change."""
    periods = valid_at(value_periods(companies, company_history, "company_id", ["name", "sector"]), instant)
    later = companies.where(F.col("created_at") > F.lit(instant).cast("timestamp_ntz")).select("company_id")
    return client_rows(periods.join(later, "company_id", "left_anti").select("company_id", "v.name", "v.sector"))


def fact_as_of(fact: DataFrame, src: Tables, clients: DataFrame, sites: DataFrame, couriers: DataFrame) -> DataFrame:
    """One row per state change with what was valid at its time: the client's name and industry, and the keys of the site's and the
    courier's version. ``clients`` are periods of :func:`value_periods`; all three histories should be stored."""
    users = src["app_users"].select("user_id", F.col("site_id").alias("origin_site_id"))
    parties = src["services"].select("service_id", "company_id", "courier_id", "user_id").join(users, "user_id", "left")
    rows = fact.select("state_change_key", "service_id", "state_ts").join(parties.drop("user_id"), "service_id", "left")
    rows = valid_at_each(rows, sites, "site_id", "state_ts", {"site_key": "origin_site_key"}, of="origin_site_id")
    rows = valid_at_each(rows, couriers, "courier_id", "state_ts", {"courier_key": "courier_key"})
    rows = valid_at_each(rows, clients, "company_id", "state_ts", {"v": "_client"})
    return rows.select("state_change_key", "service_id", "state_ts", F.col("_client.name").alias("client_name"),
                       F.col("_client.sector").alias("industry"), "origin_site_key",
                       F.coalesce("courier_key", F.lit(UNASSIGNED_KEY)).cast("long").alias("courier_key"))


def merged_history(histories: dict[str, DataFrame]) -> DataFrame:
    """The stored histories of all changing dimensions in one table, one row per version."""
    labels = {"dim_client": "client", "dim_site": "site", "dim_courier": "courier"}
    out = None
    for name, versions in histories.items():
        natural, _, tracked = TRACKED[name]
        has = {c.replace("client_name", "name").replace("site_name", "name").replace("courier_name", "name"): c for c in tracked}
        rows = versions.select(
            F.lit(labels[name]).alias("dimension"), F.col(natural).alias("natural_id"),
            *(F.col(has[c]).alias(c) if c in has else F.lit(None).cast(kind).alias(c) for c, kind in MERGED_COLUMNS.items()),
            "valid_from", "valid_to", "is_current")
        out = rows if out is None else out.unionByName(rows)
    return out


def apply_snapshot(spark: SparkSession, root: str, name: str, snapshot: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """Apply a snapshot of dimension ``name`` to its type-2 history under ``root/name`` and store
    the new history version; returns it.

    The instants of all loads are stored with the history. A load that is already in it changes nothing, whichever
    one it is; a new load must be later than all others."""
    natural, key, tracked = TRACKED[name]
    store = TableStore(spark, os.path.join(root, name))
    history, loads = None, []
    if store.current_version():
        history = store.read("history")
        loads = [r["as_of"] for r in store.read("loads").collect()]
        if as_of in loads:
            return history
        if as_of < max(loads):
            raise ValueError(f"{name} has later loads than {as_of}")
    merged = scd2_merge(history, snapshot, natural, tracked, key, as_of)
    version = store.new_version()
    store.write(version, "history", merged)
    store.write(version, "loads", spark.createDataFrame([(t,) for t in [*loads, as_of]], "as_of timestamp_ntz"))
    store.publish(version)
    return store.read("history")
