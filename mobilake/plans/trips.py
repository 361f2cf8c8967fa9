"""Trips through the layers: landed files -> Bronze -> Silver (verdicts, repairs, dedup) -> fact.

Each step is a pure DataFrame function (``*_rows``) plus a build that writes it with the right
load mode. Row rules judge the loaded values before any repair, so imputation never hides an
issue; deduplication only sorts and shuffles trips whose seven key columns repeat, and combines
those before the shuffle, so a hot key never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.functions import codes
from mobilake.functions.columns import HOUR_KEY, hour_key, local_to_utc, surrogate_key, wall_seconds
from mobilake.operators import clean, dedup, merge, rules
from mobilake.operators.rules import RowRule
from mobilake.session import TRIP_ZONE
from mobilake.sources import landing

# Bronze column <- landing column, where the names differ.
LANDING_NAMES = {
    "vendor_id": "VendorID",
    "ratecode_id": "RatecodeID",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
}

EARLIEST_PICKUP = dt.datetime(2009, 1, 1)
ZONE_LO, ZONE_HI = codes.ZONE_ID_RANGE
FAIL_RULES = [1, 2, 3, 4, 5, 6]


# ---------------------------------------------------------------- Bronze

def bronze_rows(landed: DataFrame, at) -> DataFrame:
    """Landed rows renamed to snake_case, typed and stamped with the batch load time."""
    stamped = landing.stamp_lineage(landed, at)
    return clean.conform(stamped, LANDING_NAMES, schemas.BRONZE_TRIPS)


def load_month(table: merge.Table, landed: DataFrame, year_month: str, at) -> None:
    """Load one month's files into the Bronze trip table; a file already loaded is skipped whole."""
    rows = bronze_rows(landing.of_month(landed, year_month), at)
    merge.append_new_batches(table, rows, "source_file")


# ---------------------------------------------------------------- row rules

def _c(name: str) -> Column:
    return F.col(name)


def _not(holds: Column) -> Column:
    """True where ``holds`` is false or, for a missing value, unknown."""
    return ~F.coalesce(holds, F.lit(False))


def trip_rules(as_of: dt.datetime) -> list[RowRule]:
    """The twenty row rules in array order. FAIL rules 1-6 quarantine; WARN rules 7-20 flag."""
    pu, do = _c("lpep_pickup_datetime"), _c("lpep_dropoff_datetime")
    fare, dist = _c("fare_amount"), _c("trip_distance")
    pay = _c("payment_type")
    return [
        RowRule(1, "FAIL", "lpep_pickup_datetime", "pickup or dropoff time is missing",
                lambda: pu.isNull() | do.isNull()),
        RowRule(2, "FAIL", "lpep_dropoff_datetime", "dropoff is before pickup", lambda: do < pu),
        RowRule(3, "FAIL", "lpep_pickup_datetime", "pickup is in the future or before 2009",
                lambda: (pu > F.lit(as_of).cast("timestamp_ntz")) | (pu < F.lit(EARLIEST_PICKUP).cast("timestamp_ntz"))),
        RowRule(4, "FAIL", "pu_location_id", "pickup zone is missing or outside 1-265",
                lambda: _not(_c("pu_location_id").between(ZONE_LO, ZONE_HI))),
        RowRule(5, "FAIL", "do_location_id", "dropoff zone is missing or outside 1-265",
                lambda: _not(_c("do_location_id").between(ZONE_LO, ZONE_HI))),
        RowRule(6, "FAIL", "source_file", "source file is not recorded", lambda: _c("source_file").isNull()),
        RowRule(7, "WARN", "lpep_dropoff_datetime", "dropoff equals pickup", lambda: do == pu),
        RowRule(8, "WARN", "fare_amount", "fare is negative", lambda: fare < 0),
        RowRule(9, "WARN", "total_amount", "total is negative", lambda: _c("total_amount") < 0),
        RowRule(10, "WARN", "tip_amount", "tip is negative", lambda: _c("tip_amount") < 0),
        RowRule(11, "WARN", "trip_distance", "distance is negative", lambda: dist < 0),
        RowRule(12, "WARN", "trip_distance", "distance is zero", lambda: dist == 0),
        RowRule(13, "WARN", "passenger_count", "passenger count is missing or not positive",
                lambda: _not(_c("passenger_count") > 0)),
        RowRule(14, "WARN", "ratecode_id", "rate code is missing or unknown",
                lambda: _not(_c("ratecode_id").isin(*codes.RATECODE_DOMAIN))),
        RowRule(15, "WARN", "payment_type", "payment type is missing or unknown",
                lambda: _not(pay.isin(*codes.PAYMENT_DOMAIN))),
        RowRule(16, "WARN", "trip_type", "trip type is missing or unknown",
                lambda: _not(_c("trip_type").isin(*codes.TRIP_TYPE_DOMAIN))),
        RowRule(17, "WARN", "vendor_id", "vendor is missing or unknown",
                lambda: _not(_c("vendor_id").isin(*codes.VENDOR_DOMAIN))),
        RowRule(18, "WARN", "tip_amount", "cash trip records a tip", lambda: (pay == 2) & (_c("tip_amount") > 0)),
        RowRule(19, "WARN", "store_and_fwd_flag", "flag is not Y or N",
                lambda: ~_c("store_and_fwd_flag").isin(*codes.FLAG_DOMAIN)),
        RowRule(20, "WARN", "fare_amount", "fare over 100 for no distance in under a minute",
                lambda: (fare > 100) & (dist == 0) & (wall_seconds(pu, do) < 60)),
    ]


def row_verdicts(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every Bronze row with the numbers of the rules it fires and its status."""
    tagged = rules.tag_issues(bronze, trip_rules(as_of), issues="__issues", fired="fired_rules")
    return tagged.withColumn("dq_status", rules.status_from_mask("__rule_mask", trip_rules(as_of))).drop("__issues", "__rule_mask")


# ---------------------------------------------------------------- repairs

CODE_DEFAULTS = {"ratecode_id": 99, "payment_type": 5, "trip_type": 1}
CLAMPED = ["extra", "mta_tax", "tip_amount", "tolls_amount", "congestion_surcharge", "cbd_congestion_fee"]


def repair(bronze: DataFrame) -> DataFrame:
    """The Silver repairs, each decided on the loaded values.

    NULL codes get defaults (out-of-domain codes stay), a missing or non-positive passenger count
    becomes 1, zone ids outside 1-265 become NULL, negative surcharges become 0 and a cash trip's
    tip becomes 0 even when it was NULL. Fare, improvement surcharge, total and distance stay.
    """
    cash = F.col("payment_type") == 2
    out = bronze.withColumn("__cash", F.coalesce(cash, F.lit(False)))
    out = clean.impute(out, CODE_DEFAULTS)
    out = clean.at_least_one(out, "passenger_count")
    out = clean.null_outside(out, ["pu_location_id", "do_location_id"], ZONE_LO, ZONE_HI)
    out = clean.clamp_negative(out, CLAMPED)
    out = out.withColumn("tip_amount", F.when(F.col("__cash"), F.lit(0.0)).otherwise(F.col("tip_amount")))
    return out.drop("__cash")


# ---------------------------------------------------------------- Silver

def silver_rows(bronze: DataFrame, as_of: dt.datetime, at) -> DataFrame:
    """Tag on loaded values, repair, keep the highest fare per trip key, classify.

    FAIL rows are kept: quarantine is a status, not a deletion.
    """
    def judged(rows: DataFrame) -> DataFrame:
        tagged = rules.tag_issues(rows, trip_rules(as_of))
        return repair(tagged.withColumn("dq_status", rules.status_from_mask("__rule_mask", trip_rules(as_of))).drop("__rule_mask"))

    zones = {c: F.when(F.col(c).between(ZONE_LO, ZONE_HI), F.col(c)) for c in ("pu_location_id", "do_location_id")}
    repaired_key = [zones.get(k, F.col(k)) for k in schemas.TRIP_KEY]
    best = dedup.keep_best_of_few(bronze, schemas.TRIP_KEY, by=["fare_amount"], prepare=judged, hashed=repaired_key)
    return best.withColumn("silver_at", F.lit(at).cast("timestamp")).select(
        *[f.name for f in schemas.SILVER_TRIPS.fields]
    )


def build_silver(table: merge.Table, bronze: DataFrame, as_of: dt.datetime, at) -> None:
    """Upsert the Silver trips on the seven key columns, NULL-safe; nothing is ever deleted."""
    merge.upsert(table, silver_rows(bronze, as_of, at), schemas.TRIP_KEY, null_safe=True, check_keys=False)


def build_silver_increment(table: merge.Table, new_bronze: DataFrame, as_of: dt.datetime, at) -> DataFrame:
    """Fold the trips of newly loaded Bronze rows into Silver and return the changes.

    The best new row of each trip competes with the stored one, and keeping the best row is
    associative, so the table ends as a rebuild from all of Bronze would leave it. A trip's
    key holds its pickup time, so only the pickup dates of the new rows are read and only dates with
    changes are rewritten. Rows that lose change nothing, so folding a file in again doesn't either.
    """
    fresh, stamps = silver_rows(new_bronze, as_of, at), ["ingestion_time", "silver_at"]
    changed = merge.changes(table, fresh, schemas.TRIP_KEY, by="fare_amount", ignore=stamps, parts=table.parts_in(new_bronze))
    merge.upsert(table, changed, schemas.TRIP_KEY, check_keys=False, replaced=changed.filter("replaces"))
    return changed.drop("replaces")


def silver_table(path: str) -> merge.Table:
    """The Silver trip table at ``path``, stored by pickup date as the fact is, which so takes it over unshuffled."""
    return merge.Table(path, schemas.SILVER_TRIPS, split_by="to_date(lpep_pickup_datetime)")


def valid_trips(silver: DataFrame) -> DataFrame:
    """Silver trips fit for Gold: status PASS or WARN."""
    return rules.valid_rows(silver)


def quarantined_trips(silver: DataFrame) -> DataFrame:
    """Silver trips with status FAIL and their failing reasons."""
    return rules.quarantined_rows(silver)


def unclassified_trips(silver: DataFrame) -> DataFrame:
    """Silver trips with a missing or unknown status."""
    return rules.unclassified_rows(silver)


# ---------------------------------------------------------------- Gold fact

def trip_key(cols=schemas.TRIP_KEY) -> Column:
    """The fact's trip key: 32 hex digits over the seven key columns, NULL spelled out."""
    return surrogate_key(cols)


def weather_hour_key(pickup: str = "lpep_pickup_datetime") -> Column:
    """The UTC hour key of a New York wall-clock pickup."""
    return hour_key(local_to_utc(pickup))


def trip_times(df: DataFrame) -> DataFrame:
    """Wall-clock pickup and dropoff dates and the duration in minutes (rounded to 2)."""
    return df.withColumns({
        "pickup_date": F.to_date("lpep_pickup_datetime"),
        "dropoff_date": F.to_date("lpep_dropoff_datetime"),
        "trip_duration_minutes": F.round(wall_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime") / 60.0, 2),
    })


def join_hourly(df: DataFrame, weather_keys: DataFrame) -> DataFrame:
    """Attach the weather hour a New York pickup falls in, as ``weather_key``: the pickup read as
    local time, converted to UTC and truncated to the hour, when the hourly dimension has it.

    ``weather_keys`` holds one ``weather_key`` per hour; it is small and joined by broadcast when
    its size allows, so the trips are not shuffled.
    """
    from mobilake.operators.joins import broadcast_checked

    hours = broadcast_checked(weather_keys.select(F.col("weather_key").alias("__hour")).distinct())
    keyed = df.withColumn("__hour", weather_hour_key())
    return keyed.join(hours.withColumn("weather_key", F.col("__hour")), "__hour", "left").drop("__hour")


def fact_rows(valid: DataFrame, dim_weather_keys: DataFrame, at) -> DataFrame:
    """The 31-column trip fact from valid Silver trips and the weather dimension's keys."""
    keyed = join_hourly(trip_times(valid.withColumn("trip_key", trip_key())), dim_weather_keys)
    return keyed.select(
        "trip_key",
        "pickup_date",
        "dropoff_date",
        "weather_key",
        F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"),
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "trip_duration_minutes",
        "passenger_count",
        "trip_distance",
        "vendor_id",
        codes.decode(F.col("vendor_id"), codes.VENDOR_NAMES).alias("vendor_name"),
        F.col("payment_type").alias("payment_type_id"),
        codes.decode(F.col("payment_type"), codes.PAYMENT_TYPES).alias("payment_type"),
        "ratecode_id",
        codes.decode(F.col("ratecode_id"), codes.RATE_CODES).alias("ratecode_description"),
        F.col("trip_type").alias("trip_type_id"),
        codes.decode(F.col("trip_type"), codes.TRIP_TYPES).alias("trip_type_description"),
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "congestion_surcharge", "cbd_congestion_fee", "total_amount",
        "store_and_fwd_flag",
        "qc_error_descriptions",
        F.lit(at).cast("timestamp").alias("created_at"),
    )


def build_fact(table: merge.Table, valid: DataFrame, dim_weather_keys: DataFrame, at, settled: bool = False) -> None:
    """Upsert the fact on ``trip_key``; a re-upserted trip keeps its first ``created_at``.

    The table is stored by pickup date, and only the dates of the given trips are rewritten. Trips read
    straight from the Silver table are ``settled``: they lie together by date and aren't shuffled.
    """
    merge.upsert_preserving(table, fact_rows(valid, dim_weather_keys, at), "trip_key", ["created_at"], settled)


def note_waiting(waiting: merge.Table, fact: merge.Table, spark: SparkSession, dates: Sequence[str] | None = None) -> None:
    """Renew the list of pickup dates that have trips without weather, for all dates or the given ones."""
    bare = fact.read(spark, dates).filter("weather_key IS NULL").groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    if dates is not None:
        bare = bare.unionByName(waiting.read(spark).filter(~F.col("pickup_date").cast("string").isin(*dates)))
    waiting.replace(bare.coalesce(1))


def join_late_weather(fact: merge.Table, waiting: merge.Table, new_hours: DataFrame) -> None:
    """Give stored trips without a weather hour the one that has come in since.

    ``new_hours`` are the weather keys that the dimension lacked before. Of the fact, only waiting dates
    that these hours fall on in New York are read, whatever else waits.
    """
    spark = new_hours.sparkSession
    local = F.to_date(F.from_utc_timestamp(F.to_timestamp("weather_key", HOUR_KEY), TRIP_ZONE))
    dates = [str(r[0]) for r in new_hours.select(local.alias("pickup_date")).distinct().join(waiting.read(spark), "pickup_date", "left_semi").collect()]
    if dates:
        held = fact.read(spark, dates).withColumnRenamed("weather_key", "__known")
        fact.replace(None, dates, settled=join_hourly(held, new_hours).withColumn("weather_key", F.coalesce("__known", "weather_key")))
        note_waiting(waiting, fact, spark, dates)


def fact_table(path: str) -> merge.Table:
    """The fact table at ``path``, stored by pickup date."""
    return merge.Table(path, schemas.FACT_TRIP, split_by="pickup_date")
