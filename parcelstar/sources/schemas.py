"""Declared schemas of the twelve operational source tables.

Every identifier is a ``bigint``; timestamps are naive (``timestamp_ntz``), so no session time
zone can move them; ``event_time`` stays text because the feed carries malformed values that are
validated downstream.
"""

from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


L, S, TS, D, B = LongType(), StringType(), TimestampNTZType(), DateType(), BooleanType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    "departments": _schema(("department_id", L), ("name", S)),
    "cities": _schema(("city_id", L), ("name", S), ("department_id", L)),
    "codes": _schema(("code_id", L), ("catalog", S), ("code", L), ("name", S)),
    "companies": _schema(("company_id", L), ("name", S), ("sector", S), ("tax_id", S),
                         ("created_at", TS), ("updated_at", TS)),
    "sites": _schema(("site_id", L), ("company_id", L), ("city_id", L), ("name", S),
                     ("address", S)),
    "accounts": _schema(("account_id", L), ("username", S), ("first_name", S), ("last_name", S),
                        ("email", S), ("is_active", B), ("date_joined", TS)),
    "app_users": _schema(("user_id", L), ("account_id", L), ("site_id", L)),
    "couriers": _schema(("courier_id", L), ("account_id", L), ("phone", S), ("hired_on", D)),
    "destinations": _schema(("destination_id", L), ("city_id", L), ("address", S),
                            ("contact_name", S)),
    "services": _schema(("service_id", L), ("company_id", L), ("user_id", L), ("courier_id", L),
                        ("destination_id", L), ("service_type_id", L), ("vehicle_type_id", L),
                        ("requested_at", TS), ("description", S)),
    "state_events": _schema(("event_id", L), ("service_id", L), ("state_id", L),
                            ("event_date", D), ("event_time", S), ("recorded_at", TS),
                            ("channel", S)),
    "incidents": _schema(("incident_id", L), ("service_id", L), ("incident_type_id", L),
                         ("reported_at", TS), ("description", S)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

#: Natural (first) key of each source table; ``state_events`` repeats rows with equal event_id.
SOURCE_KEYS = {
    "departments": "department_id", "cities": "city_id", "codes": "code_id",
    "companies": "company_id", "sites": "site_id", "accounts": "account_id",
    "app_users": "user_id", "couriers": "courier_id", "destinations": "destination_id",
    "services": "service_id", "state_events": "event_id", "incidents": "incident_id",
}
