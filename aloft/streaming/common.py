"""Shared pieces of the streaming jobs: sources, sinks and running a query to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


#: Keeps state on disk, not on the heap: deduplication never forgets a key.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` with an explicit schema.

    ``file_glob`` picks one table when several share the folder, kept as one
    file or as a folder of part files;
    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # the source takes one file only from a path with a pattern, so the last letter becomes one
    return reader.parquet(f"{folder}/{file_glob[:-1]}[{file_glob[-1]}]" if file_glob else folder)


def run(writer_builder: Callable[[], object], available_now: bool = True,
        query_conf: dict[str, str] | None = None, spark: SparkSession | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` and, for ``available_now``, wait until the input is drained.

    ``query_conf`` holds SQL settings for this query alone: a streaming query
    plans its micro-batches on a copy of the session taken when it starts, so
    they are set just for the start and then restored.

    With ``available_now`` the query processes everything that has landed, in
    as many micro-batches as the source limits allow, then stops; its progress
    stays in the checkpoint, so the next run continues where this one ended.
    Without it the query keeps running and is returned to the caller.
    """
    writer = writer_builder()
    if available_now:
        writer = writer.trigger(availableNow=True)
    query_conf = STATE_STORE | (query_conf or {})
    spark = spark or SparkSession.active()
    saved = {k: spark.conf.get(k, None) for k in query_conf}
    try:
        for k, v in query_conf.items():
            spark.conf.set(k, v)
        query = writer.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
