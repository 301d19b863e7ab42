"""Working on texts in Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are handed on in groups of about so many bytes, so that memory does not depend on how many
#: long texts share a batch.
GROUP_BYTES = 4 << 20


def grouped(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive groups of rows with about ``group_bytes`` of text each."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        size += n or 0
        if size >= group_bytes:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, carry: list[str], text_col: str, made: str,
              setup: Callable[[], Callable[[list[str]], list]], group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The columns ``carry`` of ``docs`` and those of the schema ``made``, which are computed from the
    text. ``setup`` runs once per task and returns a function from texts (empty for null) to one
    sequence per column of ``made``."""
    fields = docs.select(*carry).schema
    names = [x.split()[0] for x in made.split(",")]
    rows = docs.select(*carry, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, end in grouped(texts, group_bytes):
                kept = [batch.column(i).slice(start, end - start) for i in range(batch.num_columns - 1)]
                columns = work(texts.slice(start, end - start).to_pylist())
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c) for c in columns)], [*carry, *names])

    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), made])
    return rows.mapInArrow(run, ddl)


def flat_map_texts(docs: DataFrame, columns: list[str], text_col: str, made: str,
                   setup: Callable[[], Callable[[Iterator[list[list]]], Iterator[list]]]) -> DataFrame:
    """Rows of the schema ``made``, any number for any number of texts. ``setup`` runs once per task and
    returns a function from the task's groups of texts to groups of rows. A group of texts has a list of
    values for each of ``columns`` and then the texts (empty for null), a group of rows a sequence of
    values for each column of ``made``."""
    names = [x.split()[0] for x in made.split(", ")]
    rows = docs.select(*columns, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
        for batch in batches:
            for start, end in grouped(batch.column(batch.num_columns - 1)):
                yield [c.slice(start, end - start).to_pylist() for c in batch.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in setup()(groups(batches)):
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)

    return rows.mapInArrow(run, made)
