"""Column lists and types of the tables the pipeline produces.

Inputs are conformed to these schemas by name and position; outputs are always
written in the declared order so that positional readers (CSV exports,
``INSERT`` by position) see the same layout every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source labels: both GPS layouts share one label.
GPS_SOURCE = "addis_csv"
PASSENGER_SOURCE = "passengers_parquet"

NORMALIZED_TRIP = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("operating_day", T.DateType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("duration_min", T.DoubleType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("delay_min", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)
NORMALIZED_COLUMNS = NORMALIZED_TRIP.fieldNames()

_TYPES = {f.name: f.dataType for f in NORMALIZED_TRIP.fields}
_TYPES.update(
    {
        "delay_reason": T.StringType(),
        "weather_main": T.StringType(),
        "weather_description": T.StringType(),
        "is_peak_hour": T.BooleanType(),
    }
)

TRIPS_COLUMNS = [
    "source",
    "trip_id",
    "route_id",
    "operating_day",
    "start_ts",
    "end_ts",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "distance_km",
    "duration_min",
    "avg_speed_kmh",
    "passenger_count",
    "delay_min",
    "delay_reason",
    "weather_main",
    "weather_description",
    "hour",
    "day_of_week",
    "is_peak_hour",
]
TRIPS = T.StructType([T.StructField(c, _TYPES[c]) for c in TRIPS_COLUMNS])

FACT_TRIPS_COLUMNS = [
    "trip_id",
    "source",
    "route_id",
    "operating_day",
    "hour",
    "day_of_week",
    "start_ts",
    "end_ts",
    "duration_min",
    "distance_km",
    "avg_speed_kmh",
    "passenger_count",
    "delay_min",
    "delay_reason",
    "weather_main",
    "weather_description",
    "is_peak_hour",
]

ROUTES = T.StructType(
    [T.StructField("route_id", T.StringType()), T.StructField("route_name", T.StringType())]
)

ANALYTICS_SUMMARY = T.StructType(
    [
        T.StructField("operating_day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("avg_delay_min", T.DoubleType()),
        T.StructField("peak_hour_trip_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TABLES = {"trips": TRIPS, "routes": ROUTES, "analytics_summary": ANALYTICS_SUMMARY}

# Declared layouts of the landed tables as DDL (read with these, no schema inference).
RAW_TABLES = {
    "gps_trips_dated": (
        "trip_date string, beginning_time string, end_time string, mileage double, "
        "initial_latitude double, initial_longitude double, final_latitude double, "
        "final_longitude double"
    ),
    "gps_trips_monthly": (
        "day_of_week int, time_range string, beginning_time int, end_time int, mileage double, "
        "initial_latitude double, initial_longitude double, final_latitude double, "
        "final_longitude double, total_time double, avg_speed double, month int"
    ),
    "passenger_records": (
        "operating_day string, line_id bigint, stop_id bigint, trip_departure bigint, "
        "trip_arrival bigint, departure bigint, arrival bigint, passengers bigint, "
        "vehicle_seats bigint, exported_at timestamp"
    ),
    "weather_observations": (
        "w_lat double, w_lon double, w_epoch_hour bigint, weather_main string, "
        "weather_description string, observed_at timestamp"
    ),
    "weather_responses": (
        "w_lat double, w_lon double, w_epoch_hour bigint, status int, body string, "
        "fetched_at timestamp"
    ),
    "weather_cache": ("cache_key string, entry string"),
    "landing_files": (
        "file_id bigint, path string, file_name string, is_dir boolean, header_line string, "
        "size_bytes bigint, modified_at timestamp"
    ),
    "route_catalog": ("route_id string, route_name string, loaded_at timestamp"),
}

WEATHER_KEYS = ["w_lat", "w_lon", "w_epoch_hour"]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: T.StructType, **constants: object) -> DataFrame:
    """Select ``schema``'s columns in order, casting each to its declared type.

    Columns absent from ``df`` become typed NULLs; ``constants`` fill columns
    with a literal (for example the source label).  Built as one projection
    of SQL expressions.
    """
    present = set(df.columns)
    exprs = []
    for field in schema.fields:
        name, sql_type = _quoted(field.name), field.dataType.simpleString()
        if field.name in constants:
            value = constants[field.name]
            literal = "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"
            exprs.append(f"CAST({literal} AS {sql_type}) AS {name}")
        elif field.name in present:
            if df.schema[field.name].dataType == field.dataType:
                exprs.append(name)
            else:
                exprs.append(f"CAST({name} AS {sql_type}) AS {name}")
        else:
            exprs.append(f"CAST(NULL AS {sql_type}) AS {name}")
    return df.selectExpr(*exprs)


def has_schema(df: DataFrame, schema: T.StructType) -> bool:
    """True when ``df`` already has exactly ``schema``'s names and types, in order."""
    return [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in schema.fields
    ]


def by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema``'s names and types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns by position, got {len(df.columns)}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )
