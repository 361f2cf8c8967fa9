"""Profiles, audits of single questions and reconciliations over the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.functions.codes import DISPATCH_VENDOR, UNKNOWN_ZONES, ZONE_ID_RANGE
from mobilake.functions.columns import elapsed_seconds, parse_double, utc_hour_of_local, wall_seconds
from mobilake.operators import clean, profile, rules
from mobilake.operators.joins import broadcast_checked, missing_names
from mobilake.plans import trips, weather
from mobilake.plans.pipeline import Landing, Layers
from mobilake.queries.layers import built_silver_trips, loaded_trips
from mobilake.quality import checks as q
from mobilake.quality import suites
from mobilake.queries.layers import SILVER_TRIPS_SQL, TRIP_RULE_FLAGS_SQL, WEATHER_CTES, ZONE_CTES
from mobilake.queries.marts import STAR_SQL

C = F.col


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers(Landing(spark, folder))


# ------------------------------------------------------------------ landed tables

def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs for every column of the landed trips."""
    return profile.null_profile(Landing(spark, folder).trips)


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct keys for the zone lookup id and the weather hour text."""
    land = Landing(spark, folder)
    return profile.key_cardinality(land.zones, "LocationID", "zone_lookup").unionByName(
        profile.key_cardinality(land.weather, "date", "weather_readings")
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids occurring more than once in the lookup."""
    z = Landing(spark, folder).zones
    return profile.duplicate_keys(z, ["LocationID"]).select(C("LocationID").alias("location_id"), "occurrences")


def zone_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows per raw borough and per raw service zone."""
    z = Landing(spark, folder).zones.select(C("Borough").alias("borough"), "service_zone")
    return profile.value_counts(z, ["borough", "service_zone"])


def distinct_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 distinct raw zone names in binary order."""
    return profile.distinct_sample(Landing(spark, folder).zones.select(C("Zone").alias("zone")), "zone", 20)


def weather_unit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Weather time range and measure extremes; a maximum above 45 suggests Fahrenheit."""
    w = Landing(spark, folder).weather
    ts = weather.parse_hour("date")
    t, r, wind = parse_double("temperature_2m"), parse_double("rain"), parse_double("wind_speed_10m")
    g = w.agg(
        F.min(ts).alias("first_hour"), F.max(ts).alias("last_hour"),
        F.min(t).alias("temp_min"), F.max(t).alias("temp_max"),
        F.min(r).alias("rain_min"), F.max(r).alias("rain_max"),
        F.min(wind).alias("wind_min"), F.max(wind).alias("wind_max"),
    )
    return g.withColumn("fahrenheit_suspected", F.coalesce(C("temp_max") > 45, F.lit(False)))


def covered_months(spark: SparkSession, folder: str) -> DataFrame:
    """UTC months with weather on at least two distinct days, with days and hours."""
    w = Landing(spark, folder).weather.withColumn("__ts", weather.parse_hour("date"))
    return profile.covered_months(w, "__ts")


def weather_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of weather: covered or not, hours, stray hours and missing days."""
    w = Landing(spark, folder).weather.withColumn("__ts", weather.parse_hour("date"))
    return profile.time_coverage(w, "__ts")


def dispatch_field_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose six dispatch fields are all present, all NULL or partly NULL."""
    t = Landing(spark, folder).trips
    fields = ["passenger_count", "RatecodeID", "payment_type", "trip_type", "store_and_fwd_flag", "congestion_surcharge"]
    nulls = sum((C(f).isNull().cast("int") for f in fields[1:]), C(fields[0]).isNull().cast("int"))
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nulls == 0).alias("all_present"),
        F.count_if(nulls == len(fields)).alias("all_null"),
        F.count_if(nulls.between(1, len(fields) - 1)).alias("partly_null"),
        F.count_if((C("VendorID") == DISPATCH_VENDOR) & C("passenger_count").isNotNull()).alias("vendor6_with_passengers"),
    )


def implied_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trips faster than 100 mph by wall-clock duration, repeats included."""
    t = Landing(spark, folder).trips
    secs = wall_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime")
    mph = C("trip_distance") / (secs / 3600.0)
    rows = t.filter(secs.isNotNull() & (secs > 0)).withColumn("__mph", mph).filter(C("__mph") > 100)
    return rows.select(
        C("VendorID").alias("vendor_id"), "lpep_pickup_datetime", "lpep_dropoff_datetime", "trip_distance",
        "source_file", F.round("__mph", 2).alias("mph"),
    )


def trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of distance, wall-clock minutes and fare of the landed trips."""
    t = Landing(spark, folder).trips
    measures = {
        "trip_distance": C("trip_distance"),
        "duration_minutes": wall_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime") / 60.0,
        "fare_amount": C("fare_amount"),
    }
    return profile.approx_quantiles(t, measures, [0.5, 0.9, 0.99, 0.999], accuracy=10_000)


def approx_trip_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows, estimated distinct trip keys and the duplicate share of the landed trips."""
    keys = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount"]
    return profile.approx_key_cardinality(Landing(spark, folder).trips, keys, rsd=0.005)


# ------------------------------------------------------------------ Bronze

def trip_surplus_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate Bronze trips on the seven key columns, zone ids outside 1-265 as NULL."""
    b = _layers(spark, folder).bronze_trips
    b = clean.null_outside(b, ["pu_location_id", "do_location_id"], *ZONE_ID_RANGE)
    return profile.surplus_rows(b, schemas.TRIP_KEY)


def charge_identity_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, totals that differ from the sum of their charges by more than a cent."""
    b = _layers(spark, folder).bronze_trips
    names = ["total_equals_sum_of_charges_v2", "total_equals_sum_of_charges_v1"]
    chosen = [c for c in suites.bronze_trip_checks(b, b, b) if c.name in names]
    counts = q.measure_counts(chosen, b)
    return counts.select("check_name", "failed_rows", "total_rows",
                         q.grade(C("failed_rows"), C("total_rows"), C("threshold_pct")).alias("status"))


def trip_zone_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trip zone ids, per role, with no row in the zone lookup, and their trips."""
    land = Landing(spark, folder)
    b = Layers(land).bronze_trips
    ids = land.zones.select(C("LocationID").alias("__z")).filter(C("__z").isNotNull()).distinct()
    out = None
    for role, col in [("pickup", "pu_location_id"), ("dropoff", "do_location_id")]:
        g = b.filter(C(col).isNotNull()).groupBy(C(col).alias("location_id")).agg(F.count(F.lit(1)).alias("trips"))
        orphans = g.join(broadcast_checked(ids), C("location_id") == C("__z"), "left_anti")
        part = orphans.select(F.lit(role).alias("role"), "location_id", "trips")
        out = part if out is None else out.unionByName(part)
    return out


def outlier_trip_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze pickup dates outside the Silver weather date range, with counts and a file name."""
    L = _layers(spark, folder)
    # The weather date range is a one-row result; its two dates become literals of the filter.
    rng = L.silver_weather.agg(F.min(F.to_date("weather_hour")).alias("lo"), F.max(F.to_date("weather_hour")).alias("hi")).first()
    pickup = F.to_date("lpep_pickup_datetime")
    if rng["lo"] is None:
        outside = pickup.isNotNull()
    else:
        outside = (pickup < F.lit(rng["lo"])) | (pickup > F.lit(rng["hi"]))
    rows = L.bronze_trips.filter(C("lpep_pickup_datetime").isNotNull() & outside)
    return rows.groupBy(pickup.alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"), F.min("source_file").alias("first_file"))


def trip_load_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    """Prove the Bronze trip load lost no rows or files and added no NULLs."""
    land, wh = loaded_trips(spark, folder, "fidelity")
    m = suites.load_fidelity(land.trips, wh.bronze_trips.read(spark))
    return m.select("check_name", "failed_rows", "total_rows", q.grade(C("failed_rows"), C("total_rows"), F.lit(0.0)).alias("status"))


def landed_files_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Trip files that stopped between layers: landed but not in Bronze, or not in Silver."""
    land, wh = built_silver_trips(spark, folder, "files")
    bronze = wh.bronze_trips.read(spark)
    silver = wh.silver_trips.read(spark)
    a = missing_names(land.trips, bronze, "source_file").select(F.lit("landed_to_bronze").alias("stage"), "source_file")
    b = missing_names(bronze, silver, "source_file").select(F.lit("bronze_to_silver").alias("stage"), "source_file")
    return a.unionByName(b)


def rule_firing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows firing each of the twenty row rules, with the rule's severity: which faults
    the source sends and how often, before deduplication."""
    L = _layers(spark, folder)
    v = trips.row_verdicts(L.bronze_trips, L.as_of)
    counts = v.select(F.explode("fired_rules").alias("rule_number")).groupBy("rule_number").agg(F.count(F.lit(1)).alias("rows"))
    severity = F.create_map(*[x for r in trips.trip_rules(L.as_of) for x in (F.lit(r.number), F.lit(r.severity))])
    return counts.select(C("rule_number").cast("int"), severity[C("rule_number")].alias("severity"), "rows")


def late_trip_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, trips whose pickup month precedes the month the file is named for."""
    t = Landing(spark, folder).trips
    file_month = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1)
    pickup_month = F.date_format("lpep_pickup_datetime", "yyyy-MM")
    late = t.filter((file_month != "") & (pickup_month < file_month))
    return late.groupBy("source_file", pickup_month.alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"))


# ------------------------------------------------------------------ Silver

def trip_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips per status: count, share of all trips and revenue."""
    return profile.status_breakdown(_layers(spark, folder).silver_trips)


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips per failing rule; a trip counts under each rule it breaks."""
    L = _layers(spark, folder)
    fail_rules = [r for r in trips.trip_rules(L.as_of) if r.number in trips.FAIL_RULES]
    tagged = rules.tag_issues(L.silver_trips, fail_rules, issues="__i", fired="__fired")
    return tagged.select(F.explode("__fired").alias("rule_number")).groupBy("rule_number").agg(
        F.count(F.lit(1)).alias("trips")
    ).select(C("rule_number").cast("int"), "trips")


def trip_zone_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips per role whose zone is NULL or matches no Silver zone."""
    L = _layers(spark, folder)
    out = None
    for role, col in [("pickup", "pu_location_id"), ("dropoff", "do_location_id")]:
        m = q.orphan_rows_measure(L.silver_trips, col, L.silver_zones, "location_id", count_nulls=True)
        part = m.select(F.lit(role).alias("role"), C("failed_rows").alias("unmatched"), C("total_rows").alias("total"))
        out = part if out is None else out.unionByName(part)
    return out


def shared_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Silver zone names held by more than one id, ignoring the two unknown ids."""
    z = _layers(spark, folder).silver_zones
    return profile.shared_labels(z, "zone_name", "location_id", exclude=UNKNOWN_ZONES).select(
        "zone_name", "rows", C("location_ids").alias("zone_ids")
    )


def weather_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten earliest Silver weather hours, to read by eye."""
    w = _layers(spark, folder).silver_weather
    return profile.preview(w, ["weather_hour"], 10).select(
        "weather_hour", "date", "temperature_2m", "rain", "weather_code", "weather_description"
    )


def missing_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of covered months that have no Silver weather hour."""
    return profile.missing_days(_layers(spark, folder).silver_weather, "weather_hour")


def trip_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """UTC pickup hours of valid trips with no Silver weather row, with their trips."""
    L = _layers(spark, folder)
    hours = L.valid_trips.groupBy(utc_hour_of_local("lpep_pickup_datetime").alias("utc_hour")).agg(F.count(F.lit(1)).alias("trips"))
    have = L.silver_weather.select(C("weather_hour").alias("__w")).distinct()
    return hours.join(broadcast_checked(have), C("utc_hour") == C("__w"), "left_anti")


def trip_weather_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest weather and trip dates and the span a calendar needs."""
    L = _layers(spark, folder)
    dates = L.silver_weather.select(F.to_date("weather_hour").alias("weather_date"))
    return weather.date_bounds(dates, L.valid_trips)


def silver_trip_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row conservation, revenue, files carried through and duplicate rate, Bronze to Silver."""
    _, wh = built_silver_trips(spark, folder, "reconcile")
    m = suites.trip_reconciliation(wh.bronze_trips.read(spark), wh.silver_trips.read(spark))
    thr = F.when(C("check_name") == "dedup_removal_rate", 5.0).otherwise(0.0)
    return m.select("check_name", "failed_rows", "total_rows", q.grade(C("failed_rows"), C("total_rows"), thr).alias("status"))


def silver_verdict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Silver statuses against their issue lists, and every FAIL condition quarantined."""
    L = _layers(spark, folder)
    counts = q.measure_counts(suites.silver_verdict_checks(L.as_of), L.silver_trips)
    return counts.select("check_name", "failed_rows", "total_rows",
                         q.grade(C("failed_rows"), C("total_rows"), F.lit(0.0)).alias("status"))


# ------------------------------------------------------------------ Gold

def unused_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Weather dimension hours that no trip in the fact falls in."""
    L = _layers(spark, folder)
    used = L.fact.select(C("weather_key").alias("__u")).filter(C("__u").isNotNull()).distinct()
    return L.dim_weather.join(used, C("weather_key") == C("__u"), "left_anti").select("weather_key", "weather_timestamp")


def calendar_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, span, duplicate keys and missing days of the built calendar."""
    d = _layers(spark, folder).dim_date
    g = d.agg(
        F.count(F.lit(1)).alias("rows_built"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count_distinct("date_key").alias("__keys"),
        F.count_distinct("full_date").alias("__days"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return g.select(
        "rows_built", "first_date", "last_date", span.alias("span_days"),
        (C("rows_built") - C("__keys")).alias("duplicate_keys"),
        (span - C("__days")).cast("bigint").alias("missing_days"),
    )


def dst_duration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose wall-clock and elapsed New York durations differ."""
    f = _layers(spark, folder).fact
    elapsed = F.round(elapsed_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime") / 60.0, 2)
    rows = f.select("trip_key", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                    C("trip_duration_minutes").alias("wall_minutes"), elapsed.alias("elapsed_minutes"))
    return rows.filter(~C("wall_minutes").eqNullSafe(C("elapsed_minutes")))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the profiles above return, over the landed tables registered
# as views under their own names. Tests compare the Spark results with them.

COLUMN_NULL_PROFILE_SQL = """
SELECT column_name, row_count, null_count FROM (UNPIVOT (
  SELECT count(*) AS row_count,
         count(*) - count(VendorID) AS VendorID,
         count(*) - count(lpep_pickup_datetime) AS lpep_pickup_datetime,
         count(*) - count(lpep_dropoff_datetime) AS lpep_dropoff_datetime,
         count(*) - count(store_and_fwd_flag) AS store_and_fwd_flag,
         count(*) - count(RatecodeID) AS RatecodeID,
         count(*) - count(PULocationID) AS PULocationID,
         count(*) - count(DOLocationID) AS DOLocationID,
         count(*) - count(passenger_count) AS passenger_count,
         count(*) - count(trip_distance) AS trip_distance,
         count(*) - count(fare_amount) AS fare_amount,
         count(*) - count(extra) AS extra,
         count(*) - count(mta_tax) AS mta_tax,
         count(*) - count(tip_amount) AS tip_amount,
         count(*) - count(tolls_amount) AS tolls_amount,
         count(*) - count(improvement_surcharge) AS improvement_surcharge,
         count(*) - count(total_amount) AS total_amount,
         count(*) - count(payment_type) AS payment_type,
         count(*) - count(trip_type) AS trip_type,
         count(*) - count(congestion_surcharge) AS congestion_surcharge,
         count(*) - count(cbd_congestion_fee) AS cbd_congestion_fee,
         count(*) - count(source_file) AS source_file
  FROM trip_records
) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count)
"""

KEY_CARDINALITY_SQL = """
SELECT 'zone_lookup' AS table_name, count(*) AS row_count, count(DISTINCT LocationID) AS distinct_keys,
       count(*) - count(LocationID) AS null_keys
FROM zone_lookup
UNION ALL
SELECT 'weather_readings', count(*), count(DISTINCT date), count(*) - count(date)
FROM weather_readings
"""

DUPLICATE_KEYS_SQL = """
SELECT LocationID AS location_id, count(*) AS occurrences
FROM zone_lookup GROUP BY LocationID HAVING count(*) > 1
"""

ZONE_VALUE_COUNTS_SQL = """
SELECT 'borough' AS column_name, Borough AS value, count(*) AS rows FROM zone_lookup GROUP BY Borough
UNION ALL
SELECT 'service_zone', service_zone, count(*) FROM zone_lookup GROUP BY service_zone
"""

DISTINCT_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY zone) AS INTEGER) AS rank, zone
FROM (SELECT DISTINCT Zone AS zone FROM zone_lookup WHERE Zone IS NOT NULL ORDER BY zone LIMIT 20)
"""

WEATHER_HOURS_CTE = """
WITH w AS (
  SELECT try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') AS ts,
         try_cast(trim(temperature_2m) AS DOUBLE) AS t,
         try_cast(trim(rain) AS DOUBLE) AS r,
         try_cast(trim(wind_speed_10m) AS DOUBLE) AS wind
  FROM weather_readings
)
"""

WEATHER_UNIT_PROFILE_SQL = WEATHER_HOURS_CTE + """
SELECT min(ts) AS first_hour, max(ts) AS last_hour, min(t) AS temp_min, max(t) AS temp_max,
       min(r) AS rain_min, max(r) AS rain_max, min(wind) AS wind_min, max(wind) AS wind_max,
       coalesce(max(t) > 45, false) AS fahrenheit_suspected
FROM w
"""

COVERED_MONTHS_SQL = WEATHER_HOURS_CTE + """
SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS hours
FROM w WHERE ts IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CAST(ts AS DATE)) >= 2
"""

WEATHER_TIME_COVERAGE_SQL = WEATHER_HOURS_CTE + """
, m AS (
  SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS hours
  FROM w WHERE ts IS NOT NULL GROUP BY 1
), gaps AS (
  SELECT m.month, count(*) AS gap_days
  FROM m, generate_series(CAST(m.month || '-01' AS DATE), last_day(CAST(m.month || '-01' AS DATE)), INTERVAL 1 DAY) g(d)
  WHERE m.days >= 2 AND CAST(g.d AS DATE) NOT IN (SELECT CAST(ts AS DATE) FROM w WHERE ts IS NOT NULL)
  GROUP BY m.month
)
SELECT m.month, m.days >= 2 AS covered, m.hours,
       CASE WHEN m.days >= 2 THEN 0 ELSE m.hours END AS stray_hours,
       CASE WHEN m.days >= 2 THEN coalesce(gaps.gap_days, 0) ELSE 0 END AS missing_days
FROM m LEFT JOIN gaps USING (month)
"""

DISPATCH_FIELD_CONSISTENCY_SQL = """
WITH n AS (
  SELECT VendorID, passenger_count,
         (passenger_count IS NULL)::INT + (RatecodeID IS NULL)::INT + (payment_type IS NULL)::INT
         + (trip_type IS NULL)::INT + (store_and_fwd_flag IS NULL)::INT + (congestion_surcharge IS NULL)::INT AS k
  FROM trip_records
)
SELECT count(*) AS rows, count(*) FILTER (WHERE k = 0) AS all_present, count(*) FILTER (WHERE k = 6) AS all_null,
       count(*) FILTER (WHERE k BETWEEN 1 AND 5) AS partly_null,
       count(*) FILTER (WHERE VendorID = 6 AND passenger_count IS NOT NULL) AS vendor6_with_passengers
FROM n
"""

IMPLIED_SPEED_OUTLIERS_SQL = """
WITH d AS (
  SELECT *, date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime) AS secs FROM trip_records
)
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, source_file,
       round(trip_distance / (secs / 3600.0), 2) AS mph
FROM d WHERE secs > 0 AND trip_distance / (secs / 3600.0) > 100
"""

CHARGE_IDENTITY_BY_VENDOR_SQL = """
WITH t AS (
  SELECT VendorID AS v, total_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) AS five,
         coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(cbd_congestion_fee, 0) AS three
  FROM trip_records
), c AS (
  SELECT 'total_equals_sum_of_charges_v2' AS check_name,
         count(*) FILTER (WHERE v = 2 AND abs(total_amount - (five + three)) > 0.01) AS failed_rows,
         count(*) FILTER (WHERE v = 2) AS total_rows FROM t
  UNION ALL
  SELECT 'total_equals_sum_of_charges_v1',
         count(*) FILTER (WHERE v = 1 AND abs(total_amount - five) > 0.01),
         count(*) FILTER (WHERE v = 1) FROM t
)
SELECT check_name, failed_rows, total_rows,
       CASE WHEN failed_rows = 0 THEN 'PASS' WHEN total_rows > 0 AND 100 * failed_rows <= 5 * total_rows THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM c
"""

TRIP_SURPLUS_ROWS_SQL = """
WITH g AS (
  SELECT count(*) AS n
  FROM trip_records
  GROUP BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
           CASE WHEN PULocationID BETWEEN 1 AND 265 THEN PULocationID END,
           CASE WHEN DOLocationID BETWEEN 1 AND 265 THEN DOLocationID END, trip_distance, total_amount
)
SELECT count(*) AS key_groups, count(*) FILTER (WHERE n > 1) AS repeated_groups,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM g
"""

TRIP_ZONE_ORPHANS_SQL = """
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trips
FROM trip_records
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY PULocationID
UNION ALL
SELECT 'dropoff', DOLocationID, count(*)
FROM trip_records
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY DOLocationID
"""

TRIP_STATUS_BREAKDOWN_SQL = SILVER_TRIPS_SQL + """
SELECT dq_status, count(*) AS trips, round(count(*) * 100.0 / sum(count(*)) OVER (), 3) AS share_pct,
       CAST(round(sum(CAST(total_amount AS DECIMAL(20, 2))), 2) AS DOUBLE) AS revenue
FROM silver GROUP BY dq_status
"""

QUARANTINE_REASONS_SQL = SILVER_TRIPS_SQL + """
SELECT CAST(r AS INTEGER) AS rule_number, count(*) AS trips
FROM (SELECT unnest(list_filter(fired_rules, lambda x: x <= 6)) AS r FROM silver)
GROUP BY r
"""

TRIP_ZONE_ORPHAN_ROWS_SQL = SILVER_TRIPS_SQL + ", " + ZONE_CTES + """
SELECT 'pickup' AS role, count(*) FILTER (WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT location_id FROM silver_zones)) AS unmatched,
       count(*) AS total FROM silver
UNION ALL
SELECT 'dropoff', count(*) FILTER (WHERE do_location_id IS NULL OR do_location_id NOT IN (SELECT location_id FROM silver_zones)),
       count(*) FROM silver
"""

SHARED_ZONE_LABELS_SQL = "WITH " + ZONE_CTES + """
SELECT zone_name, count(*) AS rows, list_sort(list(location_id)) AS zone_ids
FROM silver_zones WHERE location_id NOT IN (264, 265)
GROUP BY zone_name HAVING count(*) > 1
"""

TRIP_WEATHER_COVERAGE_SQL = SILVER_TRIPS_SQL + ", " + WEATHER_CTES + """
, hours AS (
  SELECT CAST(timezone('UTC', date_trunc('hour', timezone('America/New_York', pu))) AS TIMESTAMP) AS utc_hour
  FROM valid
)
SELECT utc_hour, count(*) AS trips FROM hours
WHERE utc_hour NOT IN (SELECT weather_hour FROM silver_weather)
GROUP BY utc_hour
"""

TRIP_WEATHER_DATE_BOUNDS_SQL = SILVER_TRIPS_SQL + ", " + WEATHER_CTES + """
, date_bounds AS (
  SELECT (SELECT min(CAST(weather_hour AS DATE)) FROM silver_weather) AS weather_min,
         (SELECT max(CAST(weather_hour AS DATE)) FROM silver_weather) AS weather_max,
         (SELECT least(min(CAST(pu AS DATE)), min(CAST(dr AS DATE))) FROM valid WHERE pu IS NOT NULL AND dr IS NOT NULL) AS trip_min,
         (SELECT greatest(max(CAST(pu AS DATE)), max(CAST(dr AS DATE))) FROM valid WHERE pu IS NOT NULL AND dr IS NOT NULL) AS trip_max
)
SELECT weather_min, weather_max, trip_min, trip_max, least(weather_min, trip_min) AS start_date,
       greatest(weather_max, trip_max) AS end_date,
       CAST(date_diff('day', least(weather_min, trip_min), greatest(weather_max, trip_max)) + 1 AS INTEGER) AS span_days
FROM date_bounds
"""

CALENDAR_AUDIT_SQL = "SELECT CAST(span_days AS BIGINT) AS rows_built, start_date AS first_date, end_date AS last_date, " \
    "span_days, CAST(0 AS BIGINT) AS duplicate_keys, CAST(0 AS BIGINT) AS missing_days FROM (" + TRIP_WEATHER_DATE_BOUNDS_SQL + ")"

OUTLIER_TRIP_DATES_SQL = TRIP_RULE_FLAGS_SQL + ", " + WEATHER_CTES + """
SELECT CAST(pu AS DATE) AS pickup_date, count(*) AS trips, min(source_file) AS first_file
FROM flags
WHERE pu IS NOT NULL AND (CAST(pu AS DATE) < (SELECT min(CAST(weather_hour AS DATE)) FROM silver_weather)
                       OR CAST(pu AS DATE) > (SELECT max(CAST(weather_hour AS DATE)) FROM silver_weather))
GROUP BY 1
"""

MISSING_WEATHER_DAYS_SQL = "WITH " + WEATHER_CTES + """
, months AS (
  SELECT date_trunc('month', weather_hour) AS m FROM silver_weather
  GROUP BY 1 HAVING count(DISTINCT CAST(weather_hour AS DATE)) >= 2
)
SELECT CAST(d AS DATE) AS missing_day
FROM months, generate_series(CAST(m AS DATE), last_day(CAST(m AS DATE)), INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(weather_hour AS DATE) FROM silver_weather)
"""

UNUSED_WEATHER_HOURS_SQL = STAR_SQL + """
SELECT weather_key, weather_timestamp FROM dim_weather
WHERE weather_key NOT IN (SELECT weather_key FROM fact WHERE weather_key IS NOT NULL)
"""

RULE_FIRING_COUNTS_SQL = TRIP_RULE_FLAGS_SQL + """
SELECT CAST(r AS INTEGER) AS rule_number, CASE WHEN r <= 6 THEN 'FAIL' ELSE 'WARN' END AS severity, count(*) AS rows
FROM (SELECT unnest(fired_rules) AS r FROM flags) GROUP BY r
"""

LATE_TRIP_ARRIVALS_SQL = """
SELECT source_file, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM trip_records
WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) <> ''
  AND strftime(lpep_pickup_datetime, '%Y-%m') < regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
GROUP BY ALL
"""
