"""Keeping the stored fact right when source rows are edited or deleted after loading.

No source column tells which rows changed. Each run stores a digest of every source row and compares it with the run
before, first by ranges of ids and then row by row within the ranges that differ. The state changes of services that
a changed row touches are put together anew; all others are taken over from the stored ones. Dimension keys may move when
a member comes or goes, so they are looked up again for all rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import distinct_key
from ..session import stored
from ..sources.store import TableStore
from . import warehouse as wh

#: The id of each source table, and the columns that count where not all do. An event can be delivered repeatedly.
IDS = {"departments": "department_id", "cities": "city_id", "codes": "code_id", "companies": "company_id", "sites": "site_id",
       "accounts": "account_id", "app_users": "user_id", "couriers": "courier_id", "destinations": "destination_id",
       "services": "service_id", "state_events": "event_id", "incidents": "incident_id"}
COUNTED = {"state_events": ["event_id", "service_id", "state_id", "event_date", "event_time"]}
RANGE_BITS = 16


def row_digests(src: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``id``, its ``range``, the ``service_id`` that the row names (if any) and a ``digest`` of its values."""
    out = None
    for name, key in IDS.items():
        rows = src[name]
        columns = COUNTED.get(name, rows.columns)
        # Nulls don't change a hash, so their places go in as well.
        values = F.xxhash64(F.concat_ws("", *(F.col(c).isNull().cast("int") for c in columns)), *columns)
        service = F.col("service_id") if "service_id" in rows.columns else F.lit(None).cast("long")
        part = rows.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), service.alias("service_id"),
                           values.alias("digest"))
        if name in COUNTED:
            part = part.groupBy("table_name", "id").agg(F.min("service_id").alias("service_id"), F.min("digest").alias("digest"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("range", F.shiftright("id", RANGE_BITS))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added, edited and deleted rows (``change``) between two tables of digests, with the services named before and now."""
    def ranges(digests, label):
        return digests.groupBy("table_name", "range").agg(F.struct(
            F.count("*"), F.bit_xor("digest"), F.bit_xor(F.xxhash64("id", "digest"))).alias(label))

    differ = stored(ranges(old, "old").join(ranges(new, "new"), ["table_name", "range"], "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))).select("table_name", "range"), "changed_ranges")

    def rows(digests, label):
        return digests.join(differ, ["table_name", "range"], "left_semi").select(
            "table_name", "id", F.struct("digest", "service_id").alias(label))

    both = rows(old, "old").join(rows(new, "new"), ["table_name", "id"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted").when(
        F.col("old.digest") != F.col("new.digest"), "edited")
    return both.select("table_name", "id", change.alias("change"), F.col("old.service_id").alias("service_before"),
                       F.col("new.service_id").alias("service_now")).where("change is not null")


def touched_services(changes: DataFrame, services: DataFrame) -> DataFrame:
    """The services whose state changes may look different: those that changed rows name, and those of changed users and
    destinations."""
    def of(table, key):
        ids = changes.where(F.col("table_name") == table).select(F.col("id").alias(key))
        return services.join(ids, key, "left_semi").select("service_id")

    named = changes.select(F.explode(F.array("service_before", "service_now")).alias("service_id"))
    return named.union(of("app_users", "user_id")).union(of("destinations", "destination_id")).where(
        "service_id is not null").distinct()


def fact_of_context(events: DataFrame, services: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The fact for stored distinct events of known services, and these services with natural ids."""
    numbered = distinct_key(events, "event_id", "state_change_key")
    rows = numbered.join(wh.with_service_keys(services, dims), "service_id")
    return wh.event_keys(rows, dims["dim_state"], keep=("state_change_key",)).select(*wh.FACT_COLUMNS)


def sync_fact(src: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Bring the fact stored under ``root`` in line with the source as it is now, and return it.

    The first run loads everything. Each run that finds changes publishes a new version with the fact, the
    numbers of changed rows per source table (``changes``) and what the next run compares with. A run that stops
    midway leaves the version before in force, and a run without changes publishes nothing."""
    store = TableStore(src["services"].sparkSession, root)
    first, version = store.current_version() is None, store.new_version()
    store.write(version, "digests", row_digests(src), sort_within=["table_name", "id"])
    digests = src["services"].sparkSession.read.parquet(store.table_path("digests", version))
    before = digests.limit(0) if first else store.read("digests")
    changes = stored(changed_rows(before, digests), "changed_rows")
    if not first and changes.isEmpty():
        return store.read("fact_state_change")
    if first:
        services, events = wh.service_context(src), src["state_events"]
    else:
        touched = stored(touched_services(changes, src["services"]), "touched_services")
        anew = {name: src[name].join(touched, "service_id", "left_semi") for name in ("services", "state_events", "incidents")}
        services = store.read("services").join(touched, "service_id", "left_anti").unionByName(
            wh.service_context({**src, **anew}))
        events = store.read("events").join(touched, "service_id", "left_anti").unionByName(
            anew["state_events"].select(*COUNTED["state_events"]))
    # Events and services stay apart until the fact is put together, so that no event carries what its service has.
    store.write(version, "services", services)
    services = src["services"].sparkSession.read.parquet(store.table_path("services", version))
    known = wh.of_known_services(events.select(*COUNTED["state_events"]), services)
    store.write(version, "events", known)
    events = src["services"].sparkSession.read.parquet(store.table_path("events", version))
    fact = fact_of_context(events, services, wh.build_dimensions(src))
    store.write(version, "fact_state_change", fact, sort_within=["service_id", "state_ts"])
    store.write(version, "changes", changes.groupBy("table_name", "change").count())
    store.publish(version)
    return store.read("fact_state_change")
