"""The on-time record layout and the column groups the pipeline works with."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 on-time fields, in file order, with their Spark SQL types.
ONTIME_FIELDS: list[tuple[str, str]] = [
    ("year", "int"),
    ("month", "int"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("dep_time", "int"),
    ("crs_dep_time", "int"),
    ("arr_time", "int"),
    ("crs_arr_time", "int"),
    ("unique_carrier", "string"),
    ("flight_num", "int"),
    ("tail_num", "string"),
    ("actual_elapsed_time", "int"),
    ("crs_elapsed_time", "int"),
    ("air_time", "int"),
    ("arr_delay", "double"),
    ("dep_delay", "int"),
    ("origin", "string"),
    ("dest", "string"),
    ("distance", "int"),
    ("taxi_in", "int"),
    ("taxi_out", "int"),
    ("cancelled", "int"),
    ("cancellation_code", "string"),
    ("diverted", "int"),
    ("carrier_delay", "int"),
    ("weather_delay", "int"),
    ("nas_delay", "int"),
    ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
]

ONTIME_COLUMNS: list[str] = [name for name, _ in ONTIME_FIELDS]
ONTIME_TYPES: dict[str, str] = dict(ONTIME_FIELDS)

# Header names of the public on-time text layout, in field order.
HEADER_NAMES: list[str] = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
HEADER_LINE: str = ",".join(HEADER_NAMES)

TEXT_COLUMNS: list[str] = [c for c, t in ONTIME_FIELDS if t == "string"]
CLOCK_COLUMNS: list[str] = ["dep_time", "crs_dep_time", "arr_time", "crs_arr_time"]

# Values unknown at take-off; a model that predicts at take-off must not see them.
POST_TAKEOFF_COLUMNS: list[str] = [
    "arr_time", "actual_elapsed_time", "air_time", "taxi_in", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]
# Text columns the linear model does not encode.
CATEGORICAL_COLUMNS: list[str] = ["unique_carrier", "tail_num", "origin", "dest", "cancellation_code"]
# Calendar columns and the cancellation flag, constant after cancelled flights are dropped.
CALENDAR_COLUMNS: list[str] = ["year", "month", "day_of_month", "day_of_week", "cancelled"]

# The seven take-off features of the arrival-delay model, in model order, and its label.
FEATURE_COLUMNS: list[str] = [
    "dep_time", "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "dep_delay", "distance", "taxi_out",
]
LABEL_COLUMN: str = "arr_delay"
# Clock columns among the features.
FEATURE_CLOCKS: list[str] = ["dep_time", "crs_dep_time", "crs_arr_time"]

# Fields known when a flight takes off, as carried by a scoring request.
TAKEOFF_FIELDS: list[str] = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "crs_elapsed_time", "dep_delay", "origin", "dest",
    "distance", "taxi_out",
]

# Natural key of a flight in the on-time layout.
NATURAL_KEY: list[str] = ["year", "month", "day_of_month", "unique_carrier", "flight_num", "origin", "crs_dep_time"]

_TYPE_MAP = {"int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType()}


def ontime_struct() -> T.StructType:
    """The 29 on-time fields as a StructType."""
    return T.StructType([T.StructField(c, _TYPE_MAP[t], True) for c, t in ONTIME_FIELDS])


def flight_records_schema() -> T.StructType:
    """Typed flight records: a surrogate ``flight_id`` then the 29 on-time fields."""
    return T.StructType([T.StructField("flight_id", T.LongType(), True)] + ontime_struct().fields)


def flight_updates_schema() -> T.StructType:
    """Change feed rows: change ids, arrival time and kind, then the 29 fields."""
    head = [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("flight_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("change_kind", T.StringType(), True),
    ]
    return T.StructType(head + ontime_struct().fields)


def departures_schema() -> T.StructType:
    """Take-off scoring requests: request id and time, then the take-off fields."""
    head = [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
    body = [T.StructField(c, _TYPE_MAP[ONTIME_TYPES[c]], True) for c in TAKEOFF_FIELDS]
    return T.StructType(head + body)


def ontime_lines_schema() -> T.StructType:
    """Raw text lines of landed files."""
    return T.StructType([
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ])
