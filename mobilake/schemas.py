"""Declared schemas of the landed files and of every table the pipeline writes."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
B = T.BooleanType()
DT = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The money columns shared by every trip table, in table order.
CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]

# A landed monthly trip file: 20 source columns under their landing names, plus the file name.
LANDED_TRIPS = struct(
    ("VendorID", I), ("lpep_pickup_datetime", NTZ), ("lpep_dropoff_datetime", NTZ),
    ("store_and_fwd_flag", S), ("RatecodeID", D), ("PULocationID", I), ("DOLocationID", I),
    ("passenger_count", D), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
    ("total_amount", D), ("payment_type", D), ("trip_type", D), ("congestion_surcharge", D),
    ("cbd_congestion_fee", D), ("source_file", S),
)

BRONZE_TRIPS = struct(
    ("vendor_id", I), ("lpep_pickup_datetime", NTZ), ("lpep_dropoff_datetime", NTZ),
    ("store_and_fwd_flag", S), ("ratecode_id", I), ("pu_location_id", I), ("do_location_id", I),
    ("passenger_count", I), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
    ("total_amount", D), ("payment_type", I), ("trip_type", I), ("congestion_surcharge", D),
    ("cbd_congestion_fee", D), ("ingestion_time", TS), ("source_file", S),
)

SILVER_TRIPS = struct(
    *[(f.name, f.dataType) for f in BRONZE_TRIPS.fields if f.name not in ("ingestion_time", "source_file")],
    ("source_file", S), ("qc_error_descriptions", T.ArrayType(S)), ("dq_status", S),
    ("ingestion_time", TS), ("silver_at", TS),
)

# The zone lookup CSV as read with a header, plus the path it came from.
LANDED_ZONES = struct(
    ("LocationID", I), ("Borough", S), ("Zone", S), ("service_zone", S), ("source_file", S),
)
ZONE_CSV = struct(("LocationID", I), ("Borough", S), ("Zone", S), ("service_zone", S))

BRONZE_ZONES = struct(
    ("location_id", I), ("borough", S), ("zone", S), ("service_zone", S),
    ("ingestion_time", TS), ("source_file", S),
)
SILVER_ZONES = struct(
    ("location_id", I), ("borough", S), ("zone_name", S), ("service_zone", S),
    ("source_file", S), ("ingestion_time", TS), ("silver_at", TS),
)
DIM_ZONE = struct(("location_id", I), ("borough", S), ("zone_name", S), ("service_zone", S))

# The ten weather measures and the month label, in file order.
WEATHER_FIELDS = [
    "temperature_2m", "apparent_temperature", "precipitation_probability", "rain",
    "weather_code", "cloud_cover", "visibility", "wind_speed_10m", "wind_gusts_10m", "month",
]
WEATHER_MEASURES = [c for c in WEATHER_FIELDS if c not in ("weather_code", "month")]

# A monthly weather CSV: 14 text columns, empty meaning NULL.
WEATHER_CSV = struct(
    ("date", S), *[(c, S) for c in WEATHER_FIELDS], ("latitude", S), ("longitude", S),
    ("source_series", S),
)
LANDED_WEATHER = struct(*[(f.name, f.dataType) for f in WEATHER_CSV.fields], ("source_file", S))

BRONZE_WEATHER = struct(
    ("date", S), *[(c, S) for c in WEATHER_FIELDS], ("ingestion_timestamp", TS),
    ("source_file_month", S),
)

SILVER_WEATHER = struct(
    ("weather_hour", TS), ("date", S), *[(c, D) for c in WEATHER_MEASURES],
    ("weather_code", I), ("weather_description", S), ("month", S), ("ingestion_timestamp", TS),
    ("source_file_month", S), ("qc_error_descriptions", T.ArrayType(S)), ("dq_status", S),
    ("silver_at", TS),
)

DIM_WEATHER = struct(
    ("weather_key", S), ("weather_date", DT), ("weather_timestamp", TS), ("temp_max_c", D),
    ("temp_min_c", D), ("temp_avg_c", D), ("feels_like_avg_c", D), ("precipitation_mm", D),
    ("rain_hours", D), ("wind_speed", D), ("wind_gust", D), ("weather_code", I),
    ("weather_condition", S),
)

DIM_DATE = struct(
    ("date_key", I), ("full_date", DT), ("year", I), ("quarter", I), ("month", I),
    ("month_name", S), ("day_of_week", I), ("day_name", S), ("is_weekend", B),
)

FACT_TRIP = struct(
    ("trip_key", S), ("pickup_date", DT), ("dropoff_date", DT), ("weather_key", S),
    ("pickup_location_id", I), ("dropoff_location_id", I), ("lpep_pickup_datetime", NTZ),
    ("lpep_dropoff_datetime", NTZ), ("trip_duration_minutes", D), ("passenger_count", I),
    ("trip_distance", D), ("vendor_id", I), ("vendor_name", S), ("payment_type_id", I),
    ("payment_type", S), ("ratecode_id", I), ("ratecode_description", S), ("trip_type_id", I),
    ("trip_type_description", S), ("fare_amount", D), ("extra", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
    ("congestion_surcharge", D), ("cbd_congestion_fee", D), ("total_amount", D),
    ("store_and_fwd_flag", S), ("qc_error_descriptions", T.ArrayType(S)), ("created_at", TS),
)

# Raw hourly weather API responses, one row per fetch.
WEATHER_RESPONSES = struct(
    ("response_id", L), ("request_json", S), ("start_epoch", L), ("end_epoch", L),
    ("interval_s", I), ("utc_offset_s", I), ("values", T.ArrayType(T.ArrayType(D))),
    ("payload", T.BinaryType()),
)

DQ_RESULTS = struct(
    ("run_id", S), ("run_ts", TS), ("layer", S), ("table_name", S), ("check_category", S),
    ("check_name", S), ("failed_rows", L), ("total_rows", L), ("failed_pct", D),
    ("threshold_pct", D), ("status", S),
)

DQ_RUN_LOG = struct(
    ("run_id", S), ("run_ts", TS), ("layer", S), ("tables_checked", I), ("checks_run", I),
    ("checks_passed", I), ("checks_warned", I), ("checks_failed", I), ("overall_status", S),
    ("finished_at", TS),
)

DQ_RULES = struct(
    ("layer", S), ("table_name", S), ("check_category", S), ("check_name", S),
    ("threshold_pct", D), ("rule_description", S), ("rationale", S), ("silver_action", S),
    ("blocking", B), ("denominator_scope", S),
)

# Pickup dates with trips that have no weather hour yet, and how much of Silver the fact has taken in.
WAITING_DATES = struct(("pickup_date", T.DateType()), ("trips", L))
FACT_PROGRESS = struct(("silver_commit", S), ("silver_at", TS))

# The seven columns that identify a trip, in key order.
TRIP_KEY = [
    "vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "pu_location_id",
    "do_location_id", "trip_distance", "total_amount",
]
FACT_KEY = [
    "vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "trip_distance", "total_amount",
]
