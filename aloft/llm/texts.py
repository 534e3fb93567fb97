"""Running a batch function over a text column, and the word rule the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aloft.plans.workspace import checkpoint_root

BROADCAST_BYTES = 16_000_000

TextFunction = Callable[[list[str | None]], dict[str, list]]


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: str, make: Callable[[], TextFunction]) -> DataFrame:
    """The ``keep`` columns of every row and the new columns that a function of its text gives.

    ``make`` builds the function once per task; it takes a batch of texts (null
    as None) and returns a list for each of ``fields`` (a DDL string). Only the
    kept columns and the text are read.
    """
    kept = [F.col(f"`{c}`") for c in keep]
    new = StructType.fromDDL(fields)
    schema = StructType([docs.schema[c] for c in keep] + new.fields)
    names = [f"k{i}" for i in range(len(keep))]
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            found = of(batch.column(len(names)).to_pylist())
            columns = [batch.column(i) for i in range(len(names))]
            columns += [pa.array(found[f.name], type=f.type) for f in types]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    inner = docs.select(*(c.alias(n) for c, n in zip(kept, names)), F.col(f"`{text}`").cast("string").alias("text"))
    return inner.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text: str, make: Callable[[], Callable[[list[str | None]], np.ndarray]]) -> DataFrame:
    """The rows whose text a batch function marks True, with all their columns as they are.

    Rows are told apart by position, not by an id, so null and repeated ids are safe.
    """
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            yield batch.filter(pa.array(of(batch.column(at).to_pylist()), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def unused(name: str, columns: list[str]) -> str:
    """The name, with underscores before it until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sized(table: DataFrame, size: Column) -> DataFrame:
    """The table, worked out once and marked for broadcast if it is small; else it is left to a shuffled join.

    ``size`` gives the bytes of a row.
    """
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    total = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key, written as text, falls in the held-out fold; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
