"""Write typed flight records back out in the raw on-time text layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.schema import HEADER_LINE, ONTIME_FIELDS


def _text_of(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "double":
        whole = c == F.floor(c)
        text = F.when(whole & (F.abs(c) < 1e15), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NA"))


def ontime_line(fields: list[tuple[str, str]] = ONTIME_FIELDS) -> Column:
    """One on-time text line from the 29 typed columns: NA for null, whole delays without a fraction."""
    return F.concat_ws(",", *[_text_of(n, k) for n, k in fields])


def to_ontime_lines(flights: DataFrame, key: str = "flight_id") -> DataFrame:
    """``(key, line)`` per flight record, in the raw on-time layout."""
    return flights.select(key, ontime_line().alias("line"))


def write_ontime_text(lines: DataFrame, path: str, line: str = "line", header: str = HEADER_LINE) -> None:
    """Write ``line`` as text files to a new folder ``path``, each file starting with the header.

    This is a one-column CSV write whose column is named after the header
    line: Spark's CSV writer puts the header at the top of every file it opens
    (also when a task rolls over to a new file), and with quoting, escaping and
    whitespace trimming switched off each value is written exactly as it is.
    The write fails if ``path`` already exists, so an export never overwrites
    data.
    """
    (lines.select(F.col(line).alias(header))
     .write.mode("errorifexists")
     .option("header", "true").option("sep", "\t").option("quote", "").option("escape", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
