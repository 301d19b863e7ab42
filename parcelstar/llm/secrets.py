"""Secrets in texts, with multipart credentials linked by position.

Reported on their own: assignments to names such as ``password`` or ``api_key``, cloud access
identifiers and long hexadecimal strings. Other parts are too weak alone: a bare key of mixed characters, an
upper-case key identifier or a service address appears in much harmless text. Each opens a scope of
``SCOPE_CHARS`` around itself, and a weak secret or identifier is reported only where the scope of a
complementary part (secret with identifier or address) overlaps its own. The host and path of an address
are no secrets; a password or parameter in it may be one.

Only SQL functions are used. Odd input: a null text has no spans; empty and very long texts are
searched whole; extra columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import spans as sp

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
          r"[A-Za-z0-9+/_.=-]++")
ASSIGNED = r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]{6}"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# 20 characters or more, padding aside; short ones without a lower-case letter are identifiers.
WEAK_SECRET = (r"(?<![A-Za-z0-9+/_-])(?!AKIA[A-Z0-9]{16})(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])"
               r"(?=[A-Z0-9+/]*+[a-z]|[A-Z0-9+/]{25})[A-Za-z0-9+/]{20,}+={0,2}+(?![A-Za-z0-9+/=_-])")
WEAK_ID = r"(?<![A-Za-z0-9])(?!AKIA)(?=[A-Z]{0,19}[0-9])[A-Z][A-Z0-9]{15,23}(?![A-Za-z0-9])"
ENDPOINT = r"(?:https?|s3|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s\"'<>]++"
#: The beginning of an address up to a place in its host or path, where names stand, not secrets.
IN_PATH = r"://(?:[^/]*@)?[^:=@]*$"

KINDS = ["assign", "access", "hex", "linked_secret", "linked_id"]
SCOPE_CHARS = 200


def latest(points: Column, marks: Column) -> Column:
    """For each of the ascending ``points``, the greatest value of the marks (structs of place and value) up to it,
    null for none. One sweep over both in order of place."""
    kind = "array<struct<at:int,late:boolean,value:int>>"
    both = F.array_sort(F.concat(
        F.transform(marks, lambda m: F.struct(m["at"], F.lit(False), m["value"])).cast(kind),
        F.transform(points, lambda p: F.struct(p, F.lit(True), F.lit(None).cast("int"))).cast(kind)))
    # greatest() skips nulls.
    return sp.let(both, lambda rows: F.transform(F.filter(F.arrays_zip(
        rows.alias("row"), sp.running(F.transform(rows, lambda r: r["value"]), lambda x, y: F.greatest(x, y)).alias("best")),
        lambda r: r["row"]["late"]), lambda r: r["best"]))


def mark(at: Column, value: Column) -> Column:
    return F.struct(at.alias("at"), value.alias("value"))


def near(parts: Column, others: Column) -> Column:
    """For each part, whether its scope meets one of ``others`` that shares no character with it."""
    before = latest(F.transform(parts, lambda p: p["start"]), F.transform(others, lambda o: mark(o["end"], o["end"])))
    after = F.reverse(latest(F.reverse(F.transform(parts, lambda p: -p["end"])),
                             F.transform(others, lambda o: mark(-o["start"], -o["start"]))))
    reach = F.arrays_zip(parts.alias("p"), before.alias("before"), after.alias("after"))
    return F.transform(reach, lambda r: F.coalesce(r["before"] >= r["p"]["start"] - SCOPE_CHARS, F.lit(False))
                       | F.coalesce(-r["after"] <= r["p"]["end"] + SCOPE_CHARS, F.lit(False)))


def near_endpoints(parts: Column, endpoints: Column) -> Column:
    """For each part, whether its scope meets an address, which may hold the part."""
    ends = latest(F.transform(parts, lambda p: p["end"] + SCOPE_CHARS), F.transform(endpoints, lambda e: mark(e["start"], e["end"])))
    return F.zip_with(parts, ends, lambda p, end: F.coalesce(end >= p["start"] - SCOPE_CHARS, F.lit(False)))


def outside_paths(parts: Column, endpoints: Column) -> Column:
    """The parts that don't begin in the host or path of an address."""
    numbers = latest(F.transform(parts, lambda p: p["start"] - 1), F.transform(endpoints, lambda e, i: mark(e["start"], i)))

    def inside(p, number):
        e = F.get(endpoints, number)
        return F.coalesce((p["start"] < e["end"]) & e["value"].substr(F.lit(1), p["start"] - e["start"]).rlike(IN_PATH), F.lit(False))

    return chosen(parts, F.zip_with(parts, numbers, lambda p, number: ~inside(p, number)))


def chosen(parts: Column, keep: Column) -> Column:
    return F.transform(F.filter(F.arrays_zip(parts.alias("p"), keep.alias("keep")), lambda r: r["keep"]), lambda r: r["p"])


def with_spans(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with a column ``out`` of spans (start, rank, end, kind, value), in text order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = {
        "assign": F.filter(sp.find(text, ASSIGN, F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))),
                           lambda s: s["value"].rlike(ASSIGNED)),
        "access": sp.find(text, ACCESS, F.contains(text, F.lit("AKIA"))),
        "hex": sp.find(text, HEX, text.rlike(HEX)),
        "weak_secret": sp.find(text, WEAK_SECRET, text.rlike(WEAK_SECRET)),
        "weak_id": sp.find(text, WEAK_ID, text.rlike(WEAK_ID)),
        "endpoint": sp.find(text, ENDPOINT, F.contains(text, F.lit("://"))),
    }
    # Each list is computed once, before it is used.
    found = docs.withColumns({f"_part_{k}": v for k, v in parts.items()})
    p = {k: F.col(f"_part_{k}") for k in parts}
    found = found.withColumn("_part_secrets", outside_paths(p["weak_secret"], p["endpoint"]))
    secrets, ids = F.col("_part_secrets"), F.concat(p["access"], p["weak_id"])
    linked = F.zip_with(near(secrets, ids), near_endpoints(secrets, p["endpoint"]), lambda a, b: a | b)
    secret = F.when(F.size(secrets) == 0, secrets).otherwise(chosen(secrets, linked))
    ident = F.when(F.size(p["weak_id"]) == 0, p["weak_id"]).otherwise(chosen(p["weak_id"], near(p["weak_id"], secrets)))
    kinds = [p["assign"], p["access"], p["hex"], secret, ident]
    spans = F.array_sort(F.concat(*(sp.labelled(x, k, i) for i, (k, x) in enumerate(zip(KINDS, kinds)))))
    return found.withColumn(out, spans).drop("_part_secrets", *(f"_part_{k}" for k in parts))
