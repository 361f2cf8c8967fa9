"""Layer tables built from a landing folder: Bronze loads, Silver builds, the Gold star schema.

Functions whose table has a load mode (append once per file, insert new keys, upsert, full
replace) run the real build into a fresh warehouse under the shared folder and return the
stored table; row-level views are derived lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.functions.codes import WMO_CODES
from mobilake.operators import merge
from mobilake.plans import trips, weather, zones
from mobilake.plans.pipeline import DEFAULT_AS_OF, MONTHS, Landing, Layers, Warehouse, backfill, monthly_refresh, now
from mobilake.session import run_folder
from mobilake.sources import landing

C = F.col
VIEW_COLUMNS = [*schemas.TRIP_KEY, "fare_amount", "source_file", "dq_status"]


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(run_folder(spark, purpose))


def loaded_trips(spark: SparkSession, folder: str, purpose: str) -> tuple[Landing, Warehouse]:
    """Only the Bronze trip table: the three monthly loads in turn, into a new warehouse."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, purpose)
    for ym in MONTHS:
        wh.load_trips(land, ym, now())
    return land, wh


def built_silver_trips(spark: SparkSession, folder: str, purpose: str) -> tuple[Landing, Warehouse]:
    """Bronze and Silver trips only."""
    land, wh = loaded_trips(spark, folder, purpose)
    wh.build_silver_trips(spark, DEFAULT_AS_OF, now())
    return land, wh


def built_weather_dimension(spark: SparkSession, land: Landing, wh: Warehouse) -> None:
    """Load Bronze weather, build Silver weather and upsert the hourly dimension."""
    wh.load_weather(land, now())
    wh.build_silver_weather(spark, now())
    weather.build_dim(wh.dim_weather, wh.silver_weather.read(spark))


def loaded_bronze(spark: SparkSession, folder: str, purpose: str = "bronze") -> tuple[Landing, Warehouse]:
    """Run the three Bronze loads, one trip month after another, into a new warehouse."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, purpose)
    for ym in MONTHS:
        wh.load_trips(land, ym, now())
    wh.load_zones(land, now())
    wh.load_weather(land, now())
    return land, wh


def built_silver(spark: SparkSession, folder: str, purpose: str = "silver") -> tuple[Landing, Warehouse]:
    """All three Bronze loads and all three Silver builds, into a new warehouse."""
    land, wh = loaded_bronze(spark, folder, purpose)
    at = now()
    wh.build_silver_trips(spark, DEFAULT_AS_OF, at)
    wh.build_silver_zones(spark, at)
    wh.build_silver_weather(spark, at)
    return land, wh


def built_gold(spark: SparkSession, folder: str, purpose: str = "gold") -> tuple[Landing, Warehouse]:
    """The whole warehouse: Bronze, Silver, the dimensions, the fact and the calendar."""
    land, wh = built_silver(spark, folder, purpose)
    wh.build_gold(spark, now())
    return land, wh


# ------------------------------------------------------------------ Bronze

def bronze_trip_load(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze trip table after loading 2026-03, 2026-04 and 2026-05 in turn."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "bronze-trips")
    for ym in MONTHS:
        wh.load_trips(land, ym, now())
    return wh.bronze_trips.read(spark)


def bronze_zone_load(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze zone table after one load of the lookup into an empty table."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "bronze-zones")
    wh.load_zones(land, now())
    return wh.bronze_zones.read(spark)


def bronze_weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze weather table after loading every landed file in order."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "bronze-weather")
    wh.load_weather(land, now())
    return wh.bronze_weather.read(spark)


# ------------------------------------------------------------------ Silver

def trip_row_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze trip row judged against the twenty row rules."""
    L = Layers(Landing(spark, folder))
    v = trips.row_verdicts(L.bronze_trips, L.as_of)
    return v.select(*schemas.TRIP_KEY, "fare_amount", "source_file", "dq_status", "fired_rules")


def trip_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips with the Silver repairs applied, one row per input row."""
    L = Layers(Landing(spark, folder))
    return trips.repair(L.bronze_trips).drop("ingestion_time")


def silver_trip_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver trip table: built from Bronze and upserted on the trip key."""
    _, wh = built_silver_trips(spark, folder, "silver-trips")
    return wh.silver_trips.read(spark)


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips fit for Gold (PASS or WARN): the key columns, fare, file and status."""
    L = Layers(Landing(spark, folder))
    return trips.valid_trips(L.silver_trips).select(*VIEW_COLUMNS)


def quarantined_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips with status FAIL, with their FAIL entries and how many there are."""
    L = Layers(Landing(spark, folder))
    return trips.quarantined_trips(L.silver_trips).select(*VIEW_COLUMNS, "fail_reasons", "fail_count")


def unclassified_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips whose status is missing or unknown; empty when Silver is sound."""
    L = Layers(Landing(spark, folder))
    return trips.unclassified_trips(L.silver_trips).select(*VIEW_COLUMNS)


def silver_zone_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver zone table, fully replaced from Bronze."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "silver-zones")
    wh.load_zones(land, now())
    wh.build_silver_zones(spark, now())
    return wh.silver_zones.read(spark).select("location_id", "borough", "zone_name", "service_zone", "source_file")


SILVER_WEATHER_COLUMNS = [
    "weather_hour", "date", *schemas.WEATHER_MEASURES, "weather_code", "weather_description", "month",
    "source_file_month", "qc_error_descriptions", "dq_status",
]


def silver_weather_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Silver weather, upserted on the date text from the Bronze weather table."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "silver-weather")
    wh.load_weather(land, now())
    wh.build_silver_weather(spark, now())
    return wh.silver_weather.read(spark).select(*SILVER_WEATHER_COLUMNS)


# ------------------------------------------------------------------ Gold

def gold_dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension, upserted from Silver zones with unknown labels folded."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "dim-zone")
    wh.load_zones(land, now())
    wh.build_silver_zones(spark, now())
    zones.build_dim(wh.dim_zone, wh.silver_zones.read(spark))
    return wh.dim_zone.read(spark)


def gold_dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly weather dimension with daily extremes, upserted from Silver weather."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "dim-weather")
    wh.load_weather(land, now())
    wh.build_silver_weather(spark, now())
    weather.build_dim(wh.dim_weather, wh.silver_weather.read(spark))
    return wh.dim_weather.read(spark)


def gold_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar over the weather dimension's dates and the valid trips' dates."""
    land, wh = built_silver_trips(spark, folder, "dim-date")
    built_weather_dimension(spark, land, wh)
    valid = trips.valid_trips(wh.silver_trips.read(spark))
    weather.build_calendar(wh.dim_date, wh.dim_weather.read(spark).select("weather_date"), valid)
    return wh.dim_date.read(spark)


def built_fact(spark: SparkSession, folder: str, purpose: str) -> tuple[Landing, Warehouse]:
    """Bronze and Silver trips, the weather dimension and the fact."""
    land, wh = built_silver_trips(spark, folder, purpose)
    built_weather_dimension(spark, land, wh)
    valid = trips.valid_trips(wh.silver_trips.read(spark))
    trips.build_fact(wh.fact, valid, wh.dim_weather.read(spark).select("weather_key"), now(), settled=True)
    return land, wh


def gold_fact_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact, upserted from valid Silver trips and the weather dimension."""
    return built_fact(spark, folder, "fact")[1].fact.read(spark)


# ------------------------------------------------------------------ whole jobs

def trip_merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the Silver trip upsert on the same Bronze input and count what it changed."""
    _, wh = built_silver_trips(spark, folder, "merge-metrics")
    before = wh.silver_trips.read(spark)
    wh.build_silver_trips(spark, DEFAULT_AS_OF, now())
    after = wh.silver_trips.read(spark)
    return merge.merge_metrics(before, after, schemas.TRIP_KEY, ignore=["silver_at"])


def silver_month_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the delivered June trips into Silver and the fact that March to May left.

    One row per Silver trip afterwards: its key and fare, whether the fact holds it and with which weather
    hour, and ``change``: ``inserted`` for a new key, ``updated`` if the fare rose, else ``unchanged``.
    """
    wh, changed = with_delivery(spark, folder, "month-increment")
    # As bytes, the hex digits of the trip key take half the room in the joins.
    fact = wh.fact.read(spark).select(F.unhex("trip_key").alias("trip_key"), "weather_key", F.lit(True).alias("__in_fact"))
    silver = wh.silver_trips.read(spark).select(*schemas.TRIP_KEY, "fare_amount", F.unhex(trips.trip_key()).alias("trip_key"))
    out = silver.join(fact, "trip_key", "left").join(changed.select(F.unhex(trips.trip_key()).alias("trip_key"), "change"), "trip_key", "left")
    return out.select(*schemas.TRIP_KEY, "fare_amount", F.coalesce("__in_fact", F.lit(False)).alias("in_fact"), "weather_key",
                      F.coalesce("change", F.lit("unchanged")).alias("change"))


def with_delivery(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, DataFrame]:
    """The fact of March to May with the delivered June file folded in, and what that changed in Silver."""
    _, wh = built_fact(spark, folder, purpose)
    return wh, fold_month(wh, landing.landed_trips(spark, f"{folder}/trip_delivery.parquet"), "2026-06")


def fold_month(wh: Warehouse, landed: DataFrame, year_month: str) -> DataFrame:
    """Take one landed month through Bronze and Silver into the fact; returns the changes in Silver."""
    spark, at = landed.sparkSession, now()
    trips.load_month(wh.bronze_trips, landed, year_month, at)
    changed = wh.build_silver_trips(spark, DEFAULT_AS_OF, at, year_month)
    trips.build_fact(wh.fact, trips.valid_trips(changed), wh.dim_weather.read(spark).select("weather_key"), at)
    return changed


def late_weather_refresh(spark: SparkSession, folder: str, late_file: str = "weather_april_2026.csv") -> DataFrame:
    """Fold a weather file in that lands after the trips of its month are in the fact.

    One row per pickup date with trips that had no weather hour before: all its trips, and how many
    had none before and have none after. Only dates that the new hours fall on are opened in the fact.
    """
    land, wh = built_silver_trips(spark, folder, "late-weather")
    late = F.col("source_file").eqNullSafe(late_file)
    for files in (land.weather.filter(~late), land.weather.filter(late)):
        at, known = now(), wh.dim_weather.read(spark).select("weather_key")
        weather.load_all(wh.bronze_weather, files, at)
        wh.build_silver_weather(spark, at)
        weather.build_dim(wh.dim_weather, wh.silver_weather.read(spark))
        hours = wh.dim_weather.read(spark).select("weather_key")
        if not wh.fact.exists(spark):
            trips.build_fact(wh.fact, trips.valid_trips(wh.silver_trips.read(spark)), hours, at, settled=True)
            trips.note_waiting(wh.waiting_dates, wh.fact, spark)
            before = wh.waiting_dates.read(spark)
        else:
            trips.join_late_weather(wh.fact, wh.waiting_dates, hours.join(known, "weather_key", "left_anti"))
    counts = wh.fact.read(spark).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    after = wh.waiting_dates.read(spark).select("pickup_date", F.col("trips").alias("waiting_after"))
    out = before.withColumnRenamed("trips", "waiting_before").join(counts, "pickup_date").join(after, "pickup_date", "left")
    return out.select("pickup_date", "trips", "waiting_before", F.coalesce("waiting_after", F.lit(0).cast("long")).alias("waiting_after"))


def monthly_refresh_job(spark: SparkSession, folder: str, year_month: str = "2026-03") -> DataFrame:
    """Run the whole monthly job for one month and return the three audit summaries."""
    land = Landing(spark, folder)
    wh = _warehouse(spark, "monthly")
    return monthly_refresh(spark, land, wh, year_month, as_of=DEFAULT_AS_OF, enforce=False)


# Audit times and load stamps differ between two runs by construction.
STAMPS = {"ingestion_time", "ingestion_timestamp", "silver_at", "created_at"}


def trip_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load month by month and all at once into two warehouses and compare every table.

    One row per table: rows each way and whether the tables are equal as multisets, load and
    audit stamps aside.
    """
    land = Landing(spark, folder)
    monthly = backfill(spark, land, _warehouse(spark, "backfill-monthly"), MONTHS, as_of=DEFAULT_AS_OF)
    whole = _warehouse(spark, "backfill-whole")
    at = now()
    for ym in MONTHS:
        whole.load_trips(land, ym, at)
    whole.load_zones(land, at)
    whole.load_weather(land, at)
    whole.build_silver_trips(spark, DEFAULT_AS_OF, at)
    whole.build_silver_zones(spark, at)
    whole.build_silver_weather(spark, at)
    whole.build_gold(spark, at)
    out = None
    for name, table in monthly.tables().items():
        if name.startswith("dq_"):
            continue
        cmp = merge.compare_tables(table.read(spark), whole.tables()[name].read(spark), ignore=STAMPS)
        part = cmp.select(F.lit(name).alias("table_name"), F.col("rows_a").alias("rows_month_by_month"),
                          F.col("rows_b").alias("rows_all_at_once"), "equal")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements over the landed ``trip_records`` view. Tests compare the Spark results
# with them.

# Landed trips typed as the Bronze load types them, with every row rule's verdict.
TRIP_RULE_FLAGS_SQL = """
WITH b AS (
  SELECT VendorID AS vendor_id, lpep_pickup_datetime AS pu, lpep_dropoff_datetime AS dr, store_and_fwd_flag AS flag,
         CAST(trunc(RatecodeID) AS INTEGER) AS ratecode_id, PULocationID AS pu_zone, DOLocationID AS do_zone,
         CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount,
         CAST(trunc(payment_type) AS INTEGER) AS payment_type, CAST(trunc(trip_type) AS INTEGER) AS trip_type,
         congestion_surcharge, cbd_congestion_fee, source_file
  FROM trip_records
), flags AS (
  SELECT *, list_filter([
    CASE WHEN pu IS NULL OR dr IS NULL THEN 1 END,
    CASE WHEN dr < pu THEN 2 END,
    CASE WHEN pu > TIMESTAMP '2026-07-01 00:00:00' OR pu < TIMESTAMP '2009-01-01 00:00:00' THEN 3 END,
    CASE WHEN pu_zone IS NULL OR pu_zone NOT BETWEEN 1 AND 265 THEN 4 END,
    CASE WHEN do_zone IS NULL OR do_zone NOT BETWEEN 1 AND 265 THEN 5 END,
    CASE WHEN source_file IS NULL THEN 6 END,
    CASE WHEN dr = pu THEN 7 END,
    CASE WHEN fare_amount < 0 THEN 8 END,
    CASE WHEN total_amount < 0 THEN 9 END,
    CASE WHEN tip_amount < 0 THEN 10 END,
    CASE WHEN trip_distance < 0 THEN 11 END,
    CASE WHEN trip_distance = 0 THEN 12 END,
    CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 13 END,
    CASE WHEN ratecode_id IS NULL OR ratecode_id NOT IN (1, 2, 3, 4, 5, 6, 99) THEN 14 END,
    CASE WHEN payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) THEN 15 END,
    CASE WHEN trip_type IS NULL OR trip_type NOT IN (1, 2) THEN 16 END,
    CASE WHEN vendor_id IS NULL OR vendor_id NOT IN (1, 2, 6) THEN 17 END,
    CASE WHEN payment_type = 2 AND tip_amount > 0 THEN 18 END,
    CASE WHEN flag IS NOT NULL AND flag NOT IN ('Y', 'N') THEN 19 END,
    CASE WHEN fare_amount > 100 AND trip_distance = 0 AND date_diff('second', pu, dr) < 60 THEN 20 END
  ], lambda x: x IS NOT NULL) AS fired_rules
  FROM b
)
"""

TRIP_ROW_VERDICTS_SQL = TRIP_RULE_FLAGS_SQL + """
SELECT vendor_id, pu AS lpep_pickup_datetime, dr AS lpep_dropoff_datetime, pu_zone AS pu_location_id,
       do_zone AS do_location_id, trip_distance, total_amount, fare_amount, source_file,
       CASE WHEN len(list_filter(fired_rules, lambda x: x <= 6)) > 0 THEN 'FAIL'
            WHEN len(fired_rules) > 0 THEN 'WARN' ELSE 'PASS' END AS dq_status,
       fired_rules
FROM flags
"""

# Silver trips reduced to what the marts need: one row per repaired key, the highest fare kept.
SILVER_TRIPS_SQL = TRIP_RULE_FLAGS_SQL + """
, keyed AS (
  SELECT *, CASE WHEN pu_zone BETWEEN 1 AND 265 THEN pu_zone END AS pu_location_id,
            CASE WHEN do_zone BETWEEN 1 AND 265 THEN do_zone END AS do_location_id,
            CASE WHEN len(list_filter(fired_rules, lambda x: x <= 6)) > 0 THEN 'FAIL'
                 WHEN len(fired_rules) > 0 THEN 'WARN' ELSE 'PASS' END AS dq_status
  FROM flags
), silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pu, dr, pu_location_id, do_location_id, trip_distance, total_amount
      ORDER BY fare_amount DESC NULLS LAST, source_file DESC, flag DESC) AS k
    FROM keyed
  ) WHERE k = 1
), valid AS (
  SELECT * FROM silver WHERE dq_status IN ('PASS', 'WARN')
)
"""

_WEATHER_TEXT = ["temperature_2m", "apparent_temperature", "precipitation_probability", "rain", "weather_code",
                 "cloud_cover", "visibility", "wind_speed_10m", "wind_gusts_10m", "month"]
_MEASURES = ["temperature_2m", "apparent_temperature", "precipitation_probability", "rain", "cloud_cover",
             "visibility", "wind_speed_10m", "wind_gusts_10m"]
_PAYLOAD_JSON = "'{' || concat_ws(',', " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || to_json({c}) END" for c in _WEATHER_TEXT) + ") || '}'"
_WMO_CASE = "CASE " + " ".join(
    f"WHEN code = {k} THEN '{v}'" for k, v in WMO_CODES.items()) + " ELSE 'Unknown' END"

# Bronze, Silver and dimension weather from the landed ``weather_readings`` view.
WEATHER_LAYERS_SQL = f"""
WITH wf AS (
  SELECT *, sha256({_PAYLOAD_JSON}) AS h FROM weather_readings
), per_file AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, date ORDER BY h DESC) AS k FROM wf) WHERE k = 1
), bronze_weather AS (
  SELECT * EXCLUDE (k2, fr) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY fr, source_file) AS k2 FROM (
      SELECT *, CASE source_file WHEN 'weather_march_2026.csv' THEN 0 WHEN 'weather_april_2026.csv' THEN 1
                                 WHEN 'weather_may_2026.csv' THEN 2 ELSE 99 END AS fr
      FROM per_file)) WHERE k2 = 1
), silver_weather AS (
  SELECT ts AS weather_hour, date,
         {", ".join(f"round(try_cast(trim({c}) AS DOUBLE), 2) AS {c}" for c in _MEASURES)},
         code AS weather_code, {_WMO_CASE} AS weather_description, month, source_file AS source_file_month
  FROM (SELECT *, try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') AS ts,
               CAST(trunc(try_cast(trim(weather_code) AS DOUBLE)) AS INTEGER) AS code
        FROM bronze_weather)
  WHERE ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-06-01 00:00:00'
), dim_weather AS (
  SELECT strftime(hr, '%Y%m%d%H') AS weather_key, CAST(hr AS DATE) AS weather_date, hr AS weather_timestamp,
         max(temperature_2m) OVER (PARTITION BY CAST(hr AS DATE)) AS temp_max_c,
         min(temperature_2m) OVER (PARTITION BY CAST(hr AS DATE)) AS temp_min_c,
         temperature_2m AS temp_avg_c, apparent_temperature AS feels_like_avg_c, rain AS precipitation_mm,
         CASE WHEN rain > 0 THEN 1.0 WHEN rain IS NOT NULL THEN 0.0 END AS rain_hours,
         wind_speed_10m AS wind_speed, wind_gusts_10m AS wind_gust, weather_code,
         coalesce(weather_description, 'Unknown') AS weather_condition
  FROM (SELECT *, date_trunc('hour', weather_hour) AS hr,
               row_number() OVER (PARTITION BY date_trunc('hour', weather_hour)
                                  ORDER BY weather_hour DESC) AS k
        FROM silver_weather) WHERE k = 1
)
"""

# The same steps as a list of named subqueries, to append to another WITH clause.
WEATHER_CTES = WEATHER_LAYERS_SQL.strip().removeprefix("WITH ")

BRONZE_WEATHER_LOAD_SQL = WEATHER_LAYERS_SQL + """
SELECT date, temperature_2m, apparent_temperature, precipitation_probability, rain, weather_code, cloud_cover,
       visibility, wind_speed_10m, wind_gusts_10m, month, source_file AS source_file_month
FROM bronze_weather
"""

SILVER_WEATHER_CLEAN_SQL = WEATHER_LAYERS_SQL + """
SELECT weather_hour, date, temperature_2m, apparent_temperature, precipitation_probability, rain, cloud_cover,
       visibility, wind_speed_10m, wind_gusts_10m, weather_code, weather_description, month, source_file_month,
       CAST([] AS VARCHAR[]) AS qc_error_descriptions, 'PASS' AS dq_status
FROM silver_weather
"""

GOLD_DIM_WEATHER_SQL = WEATHER_LAYERS_SQL + "SELECT * FROM dim_weather"

# Silver and dimension zones from the landed ``zone_lookup`` view.
ZONE_LAYERS_SQL = """
WITH zone_rows AS (
  SELECT LocationID AS location_id, trim(Borough) AS borough, trim(Zone) AS zone_name, trim(service_zone) AS service_zone,
         string_split(source_file, '/')[-1] AS source_file,
         row_number() OVER (PARTITION BY LocationID ORDER BY string_split(source_file, '/')[-1] DESC,
                            Borough DESC, Zone DESC, service_zone DESC) AS k
  FROM zone_lookup WHERE LocationID IS NOT NULL
), silver_zones AS (
  SELECT location_id, borough, zone_name, service_zone, source_file FROM zone_rows WHERE k = 1
), dim_zone AS (
  SELECT location_id,
         CASE WHEN trim(borough) IN ('N/A', 'Unknown', '') THEN 'Unknown' ELSE borough END AS borough,
         zone_name,
         CASE WHEN trim(service_zone) IN ('N/A', 'Unknown', '') THEN 'Unknown' ELSE service_zone END AS service_zone
  FROM silver_zones
)
"""

# The same steps as a list of named subqueries, to append to another WITH clause.
ZONE_CTES = ZONE_LAYERS_SQL.strip().removeprefix("WITH ")

SILVER_ZONE_CLEAN_SQL = ZONE_LAYERS_SQL + "SELECT * FROM silver_zones"

GOLD_DIM_ZONE_SQL = ZONE_LAYERS_SQL + "SELECT * FROM dim_zone"

VALID_TRIPS_SQL = SILVER_TRIPS_SQL + """
SELECT vendor_id, pu AS lpep_pickup_datetime, dr AS lpep_dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, total_amount, fare_amount, source_file, dq_status
FROM valid
"""

UNCLASSIFIED_TRIPS_SQL = SILVER_TRIPS_SQL + """
SELECT vendor_id, pu AS lpep_pickup_datetime, dr AS lpep_dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, total_amount, fare_amount, source_file, dq_status
FROM silver WHERE dq_status IS NULL OR dq_status NOT IN ('PASS', 'WARN', 'FAIL')
"""
