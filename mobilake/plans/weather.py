"""Hourly weather through the layers, and the calendar the star schema shares.

Landed monthly CSV text -> Bronze (text, one row per new date text) -> Silver (typed, decoded,
inside the load window) -> the hourly dimension; the calendar spans the weather and the trips
the fact uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.functions import codes
from mobilake.functions.columns import code_to_int, hour_key
from mobilake.operators import clean, dedup, merge
from mobilake.operators.rules import PASS

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
LOAD_WINDOW = ("2026-03-01 00:00:00", "2026-06-01 00:00:00")
MAX_CALENDAR_DAYS = 18_262  # fifty years; a longer span means corrupt dates

MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
_MONTHLY_FILE = r"^weather_([a-z]+)_([0-9]{4})\.csv$"


def file_order(name: Column) -> Column:
    """Load order of landed weather files: real months by date, then any other name ascending, then
    rows without one."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(name, _MONTHLY_FILE, 1))
    year = F.regexp_extract(name, _MONTHLY_FILE, 2)
    real = F.when(month > 0, F.struct(year.alias("year"), month.alias("month")))
    return F.struct(name.isNull().alias("unnamed"), real.isNull().alias("other"), real.alias("real"), name.alias("name"))


def parse_hour(c: str = "date"):
    """ISO text such as ``2026-03-01T00:00:00Z`` as a UTC instant; other text gives NULL."""
    return F.try_to_timestamp(F.col(c), F.lit(ISO_UTC))


# ---------------------------------------------------------------- Bronze

def bronze_rows(landed_file: DataFrame, at) -> DataFrame:
    """One landed file's rows: one per date text (greatest payload hash wins), lineage added.

    Coordinates and the series name are dropped.
    """
    best = dedup.keep_by_hash(landed_file, ["source_file", "date"], schemas.WEATHER_FIELDS)
    return best.select(
        "date", *schemas.WEATHER_FIELDS,
        F.lit(at).cast("timestamp").alias("ingestion_timestamp"),
        F.col("source_file").alias("source_file_month"),
    )


def load_file(table: merge.Table, landed_file: DataFrame, at) -> None:
    """Insert the file's hours whose date text the table lacks (NULL-safe); earlier files win."""
    merge.insert_missing(table, bronze_rows(landed_file, at), ["date"], null_safe=True)


def first_file_wins(landed: DataFrame, at) -> DataFrame:
    """The rows a file-by-file load in order would keep: within a file the greatest payload hash,
    across files the earliest file in load order. One aggregate instead of one job per file."""
    per_file = bronze_rows(landed, at)
    rest = [c for c in per_file.columns if c != "date"]
    first = per_file.groupBy("date").agg(F.min(F.struct(file_order(F.col("source_file_month")).alias("__rank"), *rest)).alias("w"))
    return first.select("date", *[F.col(f"w.{c}") for c in rest])


def load_all(table: merge.Table, landed: DataFrame, at) -> None:
    """Load every landed file as the monthly jobs would one after another, in a single pass:
    hours already in the table are kept, then the earliest file wins."""
    merge.insert_missing(table, first_file_wins(landed, at), ["date"], null_safe=True)


# ---------------------------------------------------------------- Silver

def window_with(year_month: str) -> tuple[str, str]:
    """The load window, widened so that the given month lies inside it.

    A later month comes with the day after it, since its last New York evening falls in that day's
    first UTC hours.
    """
    first = dt.datetime.strptime(year_month, "%Y-%m")
    after = (first + dt.timedelta(days=31)).replace(day=1)
    end = LOAD_WINDOW[1] if str(after) <= LOAD_WINDOW[1] else str(after + dt.timedelta(days=1))
    return min(LOAD_WINDOW[0], str(first)), end


def silver_rows(bronze: DataFrame, at, window: tuple[str, str] = LOAD_WINDOW) -> DataFrame:
    """Typed, decoded hours inside the load window, one row per date text (newest load wins)."""
    typed = bronze.withColumn("weather_hour", parse_hour("date"))
    typed = clean.within_window(typed, "weather_hour", *window)
    latest = dedup.keep_latest(typed, ["date"], "ingestion_timestamp")
    measures = clean.parse_measures(latest, schemas.WEATHER_MEASURES, 2)
    out = measures.withColumns({
        "weather_code": code_to_int(F.trim("weather_code")),
    }).withColumns({
        "weather_description": codes.decode(F.col("weather_code"), codes.WMO_CODES),
        "qc_error_descriptions": F.array().cast("array<string>"),
        "dq_status": F.lit(PASS),
        "silver_at": F.lit(at).cast("timestamp"),
    })
    return out.select(*[f.name for f in schemas.SILVER_WEATHER.fields])


def build_silver(table: merge.Table, bronze: DataFrame, at, window: tuple[str, str] = LOAD_WINDOW) -> None:
    """Upsert Silver weather on the date text."""
    merge.upsert(table, silver_rows(bronze, at, window), ["date"], null_safe=True, check_keys=False)


# ---------------------------------------------------------------- hourly dimension

def dim_rows(silver: DataFrame) -> DataFrame:
    """One row per UTC hour with its day's temperature extremes and a rain-hour flag.

    When several readings fall in one hour the newest load wins, then the latest reading.
    """
    hourly = dedup.one_per_bucket(
        silver,
        F.date_trunc("hour", F.col("weather_hour")),
        "__hour",
        [F.col("ingestion_timestamp"), F.col("weather_hour")],
    )
    rows = daily_extremes(hour_attributes(hourly, "__hour"), "temperature_2m")
    return rows.select(
        "weather_key", "weather_date", "weather_timestamp",
        F.col("day_max").alias("temp_max_c"),
        F.col("day_min").alias("temp_min_c"),
        F.col("temperature_2m").alias("temp_avg_c"),
        F.col("apparent_temperature").alias("feels_like_avg_c"),
        F.col("rain").alias("precipitation_mm"),
        "rain_hours",
        F.col("wind_speed_10m").alias("wind_speed"),
        F.col("wind_gusts_10m").alias("wind_gust"),
        "weather_code",
        "weather_condition",
    )


def hour_attributes(df: DataFrame, hour: str) -> DataFrame:
    """Hour key and UTC date of an hour; rain hours 1 when rain > 0, NULL when rain is NULL, else 0;
    the condition defaults to ``Unknown``."""
    return df.withColumns({
        "weather_key": hour_key(hour),
        "weather_date": F.to_date(hour),
        "weather_timestamp": F.col(hour),
        "rain_hours": F.when(F.col("rain") > 0, 1.0).when(F.col("rain").isNotNull(), 0.0),
        "weather_condition": F.coalesce(F.col("weather_description"), F.lit(codes.UNKNOWN)),
    })


def daily_extremes(df: DataFrame, col: str, day: str = "weather_date") -> DataFrame:
    """Each hour with its day's largest and smallest ``col`` (a window over one day's hours)."""
    w = Window.partitionBy(day)
    return df.withColumns({"day_max": F.max(col).over(w), "day_min": F.min(col).over(w)})


def build_dim(table: merge.Table, silver: DataFrame) -> None:
    """Upsert the hourly weather dimension on ``weather_key``."""
    merge.upsert(table, dim_rows(silver), ["weather_key"], null_safe=False, check_keys=False)


# ---------------------------------------------------------------- calendar

def date_bounds(weather_dates: DataFrame, valid_trips: DataFrame) -> DataFrame:
    """Earliest and latest weather and trip dates, and the inclusive span a calendar needs.

    Trips count only with both times present; pickups and dropoffs are wall-clock dates.
    """
    w = weather_dates.agg(F.min("weather_date").alias("weather_min"), F.max("weather_date").alias("weather_max"))
    both = valid_trips.filter(F.col("lpep_pickup_datetime").isNotNull() & F.col("lpep_dropoff_datetime").isNotNull())
    t = both.agg(
        F.least(F.min(F.to_date("lpep_pickup_datetime")), F.min(F.to_date("lpep_dropoff_datetime"))).alias("trip_min"),
        F.greatest(F.max(F.to_date("lpep_pickup_datetime")), F.max(F.to_date("lpep_dropoff_datetime"))).alias("trip_max"),
    )
    # Both sides are single rows; a union and a second aggregate puts them side by side.
    sides = w.select(*w.columns, F.lit(None).cast("date").alias("trip_min"), F.lit(None).cast("date").alias("trip_max")).unionByName(
        t.select(F.lit(None).cast("date").alias("weather_min"), F.lit(None).cast("date").alias("weather_max"), *t.columns)
    )
    b = sides.agg(*[F.max(c).alias(c) if c.endswith("max") else F.min(c).alias(c) for c in ["weather_min", "weather_max", "trip_min", "trip_max"]])
    b = b.withColumns({
        "start_date": F.least("weather_min", "trip_min"),
        "end_date": F.greatest("weather_max", "trip_max"),
    })
    return b.withColumn("span_days", (F.datediff("end_date", "start_date") + 1).cast("int"))


def guard_span(bounds: DataFrame, max_days: int = MAX_CALENDAR_DAYS) -> tuple[dt.date, dt.date]:
    """Return the calendar's first and last day, refusing a span over ``max_days``."""
    row = bounds.select("start_date", "end_date", "span_days").first()
    if row is None or row["start_date"] is None:
        raise ValueError("no dates to build a calendar from")
    if row["span_days"] > max_days:
        raise ValueError(
            f"calendar span of {row['span_days']} days from {row['start_date']} to {row['end_date']} "
            f"exceeds {max_days}; the dates are probably corrupt"
        )
    return row["start_date"], row["end_date"]


def calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (weekday 1 = Sunday)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMM").alias("month_name"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEE").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


def build_calendar(table: merge.Table, weather_dates: DataFrame, valid_trips: DataFrame) -> None:
    """Guard the span, then upsert the calendar on ``date_key``. Nothing is written on error.

    The dates the calendar already has count too, so later builds need only bring what is new.
    """
    weather_dates = weather_dates.unionByName(table.read(weather_dates.sparkSession).select(F.col("full_date").alias("weather_date")))
    start, end = guard_span(date_bounds(weather_dates, valid_trips))
    merge.upsert(table, calendar(weather_dates.sparkSession, start, end), ["date_key"], null_safe=False, check_keys=False)
