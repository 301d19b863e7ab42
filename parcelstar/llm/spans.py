"""Finding pattern matches with their positions, in SQL functions only.

Patterns are written with possessive quantifiers and anchored at the start of a run of the
characters that they may begin with, so that very long runs are scanned once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"
#: Numbers in a block of a running total, and characters in a part of a text.
BLOCK, PART = 256, 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each number joined with all before it, such as running totals. Arrays can only be extended by copying them,
    so blocks are done first and then moved on by those before: the time hardly grows faster than the length."""
    def last(items):
        return F.get(items, F.size(items) - 1)

    def scan(items):
        return F.aggregate(F.slice(items, 2, F.greatest(F.size(items), F.lit(0))), F.slice(items, 1, 1),
                           lambda done, x: F.concat(done, F.array(join(last(done), x))))

    def moved(blocks):
        return let(scan(F.transform(blocks, last)), lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.when(
            i == 0, block).otherwise(F.transform(block, lambda x: join(F.get(ends, i - 1), x))))))

    def whole(items):
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))
        return let(F.transform(numbers, lambda i: scan(F.slice(items, i * BLOCK + 1, BLOCK))), moved)

    return let(values, whole)


def find(text: Column, pattern: str, present: Column) -> Column:
    """All leftmost, non-overlapping matches as structs of start, end (exclusive, both in code
    points) and value. ``present`` is a cheap test that is true for every text with a match."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))

    def placed(hits):
        steps = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: gap + F.length(hit))
        return F.zip_with(running(steps, lambda x, y: x + y), hits, lambda end, hit: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(present, let(hits, placed)).otherwise(F.array().cast(SPAN))


def parts_of(text: Column) -> Column:
    """The text in parts of ``PART`` characters, for :func:`cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))


def cut(parts: Column, start: Column, length: Column) -> Column:
    """A piece of a text that is given in parts, without counting its characters from the beginning."""
    first = F.floor(start / PART).cast("int")
    n = F.floor((start + length) / PART).cast("int") - first + 1
    return F.array_join(F.slice(parts, first + 1, n), "").substr(start - first * PART + 1, length)


def labelled(found: Column, kind: str, rank: int, score: Column | None = None) -> Column:
    """Matches as spans that sort by start, then by the rank of their kind."""
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become
    one replacement, named for the first."""
    def pieces(parts):
        def piece(ends):
            def hidden(s, i):
                at = F.coalesce(F.get(ends, i - 1), F.lit(0))
                kept = F.concat(cut(parts, at, s["start"] - at), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
                return F.when(s["start"] >= at, kept).otherwise("")

            end = F.get(ends, F.size(ends) - 1)
            return F.concat(F.array_join(F.transform(spans, hidden), ""), text.substr(end + 1, F.length(text)))

        return let(running(F.transform(spans, lambda s: s["end"]), lambda x, y: F.greatest(x, y)), piece)

    return F.when(F.size(spans) == 0, text).otherwise(let(parts_of(text), pieces))
