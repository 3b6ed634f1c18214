"""Explicit schemas of every stored relation; reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

HISTORY_COLUMNS = (
    "location_id",
    "location_name",
    "forecast_date",
    "morning_forecast",
    "afternoon_forecast",
    "night_forecast",
    "summary_forecast",
    "summary_when",
    "min_temp",
    "max_temp",
    "ingested_at",
)

PHRASE_COLUMNS = ("morning_forecast", "afternoon_forecast", "night_forecast", "summary_forecast")

HISTORY = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("morning_forecast", T.StringType()),
        T.StructField("afternoon_forecast", T.StringType()),
        T.StructField("night_forecast", T.StringType()),
        T.StructField("summary_forecast", T.StringType()),
        T.StructField("summary_when", T.StringType()),
        T.StructField("min_temp", T.LongType()),
        T.StructField("max_temp", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# History stored partitioned by the local issue day of each pull.
HISTORY_BY_ISSUE_DAY = T.StructType(HISTORY.fields + [T.StructField("issue_date", T.DateType())])

# History appended by a resumable load: every row names the payload it came from.
LOADED_HISTORY = T.StructType(HISTORY.fields + [T.StructField("payload_id", T.LongType())])

# The stored latest-forecast table, partitioned by the month of the target date.
LATEST_BY_MONTH = T.StructType(HISTORY.fields + [T.StructField("target_month", T.DateType())])

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PAYLOAD_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
    ]
)

# One record of a saved response, read with every leaf as text.  A record
# whose location is not an object has a null there and keeps its other fields.
PAYLOAD_RECORD = T.StructType(
    [
        T.StructField("location", PAYLOAD_LOCATION),
        T.StructField("date", T.StringType()),
        T.StructField("morning_forecast", T.StringType()),
        T.StructField("afternoon_forecast", T.StringType()),
        T.StructField("night_forecast", T.StringType()),
        T.StructField("summary_forecast", T.StringType()),
        T.StructField("summary_when", T.StringType()),
        T.StructField("min_temp", T.StringType()),
        T.StructField("max_temp", T.StringType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

STATE_REGIONS = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

CHECK_SPECS = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("relation", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("check_type", T.StringType()),
        T.StructField("accepted_values", T.ArrayType(T.StringType())),
        T.StructField("min_value", T.LongType()),
        T.StructField("max_value", T.LongType()),
    ]
)

# Reports of the live vehicle feed, as fetched.
VEHICLE_POSITIONS = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The static timetable the vehicles run to.
TRANSIT_STOPS = T.StructType(
    [
        T.StructField("stop_id", T.LongType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TRANSIT_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("weekdays", T.ArrayType(T.LongType())),
    ]
)

TRANSIT_STOP_TIMES = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("stop_sequence", T.LongType()),
        T.StructField("stop_id", T.LongType()),
        T.StructField("arrival_time", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "forecast_history": HISTORY,
    "payloads": PAYLOADS,
    "load_runs": LOAD_RUNS,
    "locations": LOCATIONS,
    "state_regions": STATE_REGIONS,
    "check_specs": CHECK_SPECS,
    "vehicle_positions": VEHICLE_POSITIONS,
    "transit_stops": TRANSIT_STOPS,
    "transit_trips": TRANSIT_TRIPS,
    "transit_stop_times": TRANSIT_STOP_TIMES,
}
