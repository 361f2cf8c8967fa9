"""The landing folder, the derived layers and the stored warehouse.

``Landing`` reads the landed inputs of one folder. ``Layers`` derives every table lazily from
them, as plain DataFrames, so an analysis reads exactly the plan it needs and Catalyst prunes the
rest. ``Warehouse`` stores the same tables under a root, one layer per folder, with the load
mode each table needs; ``monthly_refresh`` and ``backfill`` run the whole job.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import merge
from mobilake.plans import trips, weather, zones
from mobilake.session import TRIP_ZONE, pin_utc
from mobilake.sources import landing

# Trips after this wall-clock time are judged to be in the future.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
MONTHS = ["2026-03", "2026-04", "2026-05"]


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class Landing:
    """Landed inputs in one folder, each source in one of two forms.

    Either as a Parquet table named after it, or as the files that were fetched:
    ``green-taxi/green_tripdata_YYYY-MM.parquet``, ``taxi-zone-lookup/*.csv`` and ``weather/*.csv``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        pin_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _files(self, name: str) -> str | None:
        """The folder of fetched files, if there is one."""
        fs, path = merge.filesystem(self.spark, f"{self.folder}/{name}")
        return f"{self.folder}/{name}" if fs.exists(path) else None

    @functools.cached_property
    def trips(self) -> DataFrame:
        files = self._files("green-taxi")
        return landing.read_trip_files(self.spark, files) if files else landing.landed_trips(self.spark, self.path("trip_records"))

    def trips_of(self, year_month: str) -> DataFrame:
        """The month's landed trips; of fetched files, only the month's own are read."""
        files = self._files("green-taxi")
        return landing.read_month(self.spark, files, year_month) if files else landing.of_month(self.trips, year_month)

    def months(self) -> list[str]:
        """The months that trip files have landed for, in order."""
        month = F.regexp_extract("source_file", landing.TRIP_FILE_PREFIX + r"(\d{4}-\d{2})", 1)
        return sorted(r[0] for r in self.trips.select(month).distinct().collect() if r[0])

    @functools.cached_property
    def zones(self) -> DataFrame:
        files = self._files("taxi-zone-lookup")
        return landing.read_lookup_csv(self.spark, files) if files else landing.landed_zones(self.spark, self.path("zone_lookup"))

    @functools.cached_property
    def weather(self) -> DataFrame:
        files = self._files("weather")
        return landing.read_strict_csv(self.spark, files) if files else landing.landed_weather(self.spark, self.path("weather_readings"))

    @functools.cached_property
    def responses(self) -> DataFrame:
        return landing.landed_responses(self.spark, self.path("weather_responses"))

    @functools.cached_property
    def check_results(self) -> DataFrame:
        return self.spark.read.schema(schemas.DQ_RESULTS).parquet(self.path("check_results"))

    @functools.cached_property
    def check_rules(self) -> DataFrame:
        return self.spark.read.schema(schemas.DQ_RULES).parquet(self.path("check_rules"))


def wall_clock() -> dt.datetime:
    """The present time in New York, without a zone, as trip times are."""
    return dt.datetime.now(ZoneInfo(TRIP_ZONE)).replace(tzinfo=None)


class Layers:
    """Every table of the warehouse derived lazily from a landing folder, as one load would."""

    def __init__(self, land: Landing, as_of: dt.datetime = DEFAULT_AS_OF, at: dt.datetime | None = None):
        self.land = land
        self.spark = land.spark
        self.as_of = as_of
        self.at = at or now()

    @functools.cached_property
    def bronze_trips(self) -> DataFrame:
        return trips.bronze_rows(self.land.trips, self.at)

    @functools.cached_property
    def bronze_zones(self) -> DataFrame:
        return zones.bronze_rows(self.land.zones, self.at)

    @functools.cached_property
    def bronze_weather(self) -> DataFrame:
        """Within each file the greatest payload hash wins; across files the earliest file wins."""
        return weather.first_file_wins(self.land.weather, self.at)

    @functools.cached_property
    def silver_trips(self) -> DataFrame:
        return trips.silver_rows(self.bronze_trips, self.as_of, self.at)

    @functools.cached_property
    def silver_zones(self) -> DataFrame:
        return zones.silver_rows(self.bronze_zones, self.at)

    @functools.cached_property
    def silver_weather(self) -> DataFrame:
        return weather.silver_rows(self.bronze_weather, self.at)

    @functools.cached_property
    def valid_trips(self) -> DataFrame:
        return trips.valid_trips(self.silver_trips)

    @functools.cached_property
    def dim_zone(self) -> DataFrame:
        return zones.dim_rows(self.silver_zones)

    @functools.cached_property
    def dim_weather(self) -> DataFrame:
        return weather.dim_rows(self.silver_weather)

    @functools.cached_property
    def fact(self) -> DataFrame:
        return trips.fact_rows(self.valid_trips, self.dim_weather.select("weather_key"), self.at)

    @functools.cached_property
    def date_bounds(self) -> DataFrame:
        return weather.date_bounds(self.dim_weather.select("weather_date"), self.valid_trips)

    @functools.cached_property
    def dim_date(self) -> DataFrame:
        start, end = weather.guard_span(self.date_bounds)
        return weather.calendar(self.spark, start, end)


class Warehouse:
    """The stored tables under one root: ``bronze/``, ``silver/``, ``gold/`` and ``quality/``."""

    def __init__(self, root: str):
        r = root.rstrip("/")
        self.root = r
        self.bronze_trips = merge.Table(f"{r}/bronze/green_taxi", schemas.BRONZE_TRIPS)
        self.bronze_zones = merge.Table(f"{r}/bronze/taxi_zones", schemas.BRONZE_ZONES)
        self.bronze_weather = merge.Table(f"{r}/bronze/weather", schemas.BRONZE_WEATHER)
        self.silver_trips = trips.silver_table(f"{r}/silver/green_taxi_clean")
        self.silver_zones = merge.Table(f"{r}/silver/taxi_zones_clean", schemas.SILVER_ZONES)
        self.silver_weather = merge.Table(f"{r}/silver/weather_clean", schemas.SILVER_WEATHER)
        self.dim_date = merge.Table(f"{r}/gold/dim_date", schemas.DIM_DATE)
        self.dim_zone = merge.Table(f"{r}/gold/dim_taxi_zone", schemas.DIM_ZONE)
        self.dim_weather = merge.Table(f"{r}/gold/dim_weather", schemas.DIM_WEATHER)
        self.fact = trips.fact_table(f"{r}/gold/fact_taxi_trip")
        self.waiting_dates = merge.Table(f"{r}/gold/waiting_dates", schemas.WAITING_DATES)
        self.fact_progress = merge.Table(f"{r}/gold/fact_progress", schemas.FACT_PROGRESS)
        self.dq_results = merge.Table(f"{r}/quality/dq_results", schemas.DQ_RESULTS)
        self.dq_run_log = merge.Table(f"{r}/quality/dq_run_log", schemas.DQ_RUN_LOG)
        self.dq_rules = merge.Table(f"{r}/quality/dq_rules", schemas.DQ_RULES)
        # The Silver trip commit that the latest build here came after, and the time it gave its rows.
        self.latest_build: tuple[str | None, dt.datetime] | None = None

    def tables(self) -> dict[str, merge.Table]:
        """The tables by name, without the fact's own notes on its progress."""
        return {k: v for k, v in vars(self).items() if isinstance(v, merge.Table) and k != "fact_progress"}

    # -- Bronze
    def load_trips(self, land: Landing, year_month: str, at: dt.datetime) -> None:
        trips.load_month(self.bronze_trips, land.trips_of(year_month), year_month, at)

    def load_zones(self, land: Landing, at: dt.datetime) -> None:
        zones.load_zones(self.bronze_zones, land.zones, at)

    def load_weather(self, land: Landing, at: dt.datetime, files: list[str] | None = None) -> None:
        """Load the named weather files one by one, or every landed file in one pass."""
        if files is None:
            weather.load_all(self.bronze_weather, land.weather, at)
            return
        for name in files:
            one = land.weather.filter(F.col("source_file").eqNullSafe(F.lit(name)))
            weather.load_file(self.bronze_weather, one, at)

    # -- Silver
    def build_silver_trips(self, spark: SparkSession, as_of: dt.datetime, at: dt.datetime,
                           year_month: str | None = None) -> DataFrame | None:
        """Rebuild Silver trips from all of Bronze, or fold in only one month's files and return what changed."""
        bronze = self.bronze_trips.read(spark)
        self.latest_build = (max(self.silver_trips.commits(spark), default=None), at)
        if year_month is None:
            return trips.build_silver(self.silver_trips, bronze, as_of, at)
        return trips.build_silver_increment(self.silver_trips, landing.of_month(bronze, year_month), as_of, at)

    def build_silver_zones(self, spark: SparkSession, at: dt.datetime) -> None:
        zones.build_silver(self.silver_zones, self.bronze_zones.read(spark), at)

    def build_silver_weather(self, spark: SparkSession, at: dt.datetime, year_month: str | None = None) -> None:
        """Silver weather; the load window is widened to take in ``year_month``."""
        window = weather.LOAD_WINDOW if year_month is None else weather.window_with(year_month)
        weather.build_silver(self.silver_weather, self.bronze_weather.read(spark), at, window)

    # -- Gold: dimensions first, the fact after its weather dimension, the calendar last
    def build_gold(self, spark: SparkSession, at: dt.datetime, increment: bool = False) -> None:
        """Dimensions, then the fact, then the calendar.

        An ``increment`` reads only the Silver months written since the fact last took them in, and the
        waiting dates that new weather hours fall on; otherwise the fact takes every valid row.
        """
        zones.build_dim(self.dim_zone, self.silver_zones.read(spark))
        known_hours = self.dim_weather.read(spark).select("weather_key")
        weather.build_dim(self.dim_weather, self.silver_weather.read(spark))
        dimension = self.dim_weather.read(spark)
        hours = dimension.select("weather_key")
        newest, silver = self.silver_trips.commits(spark)[-1:], self.silver_trips.read(spark)
        taken = self.fact_progress.read(spark).orderBy(F.desc("silver_commit")).first() if increment else None
        if taken:
            # Renewed dates hold older rows too. Rows of the same time are taken again, which changes nothing but
            # costs a join over them, unless a single build of a later time is all that the fact lacks.
            after, built_at = self.latest_build or (None, None)
            stamp, last = F.col("silver_at"), F.lit(taken.silver_at).cast("timestamp")
            later = after == taken.silver_commit and taken.silver_at is not None and built_at > taken.silver_at
            silver = self.silver_trips.since(spark, taken.silver_commit).filter(stamp > last if later else stamp >= last)
        valid = trips.valid_trips(silver)
        trips.build_fact(self.fact, valid, hours, at, settled=True)
        trips.note_waiting(self.waiting_dates, self.fact, spark, self.fact.parts_in(trips.trip_times(valid)) if taken else None)
        if taken:
            trips.join_late_weather(self.fact, self.waiting_dates, hours.join(known_hours, "weather_key", "left_anti"))
        weather.build_calendar(self.dim_date, dimension.select("weather_date"), valid)
        if newest:
            self.fact_progress.append(silver.agg(F.lit(newest[0]).alias("silver_commit"), F.coalesce(F.max("silver_at"), F.lit(taken and taken.silver_at)).alias("silver_at")))


def monthly_refresh(
    spark: SparkSession, land: Landing, wh: Warehouse, year_month: str,
    as_of: dt.datetime | None = None, at: dt.datetime | None = None, enforce: bool = True,
) -> DataFrame:
    """The whole monthly job: three Bronze loads, audit, three Silver builds, audit, Gold, audit.

    Each audit writes its results and run summary before its gate decides; with ``enforce`` a
    stopping verdict raises and the later layers are not built. Returns the run summaries. Trips
    later than ``as_of``, by default the present New York time, are taken as faulty.
    """
    from mobilake.quality import audits

    at, as_of = at or now(), as_of or wall_clock()
    wh.load_trips(land, year_month, at)
    wh.load_zones(land, at)
    wh.load_weather(land, at)
    audits.audit_bronze(spark, wh, land, run_id=str(uuid.uuid4()), run_ts=now(), enforce=enforce, year_month=year_month)
    wh.build_silver_trips(spark, as_of, at, year_month=year_month)
    wh.build_silver_zones(spark, at)
    wh.build_silver_weather(spark, at, year_month)
    audits.audit_silver(spark, wh, run_id=str(uuid.uuid4()), run_ts=now(), enforce=enforce, as_of=as_of)
    wh.build_gold(spark, at, increment=True)
    audits.audit_gold(spark, wh, run_id=str(uuid.uuid4()), run_ts=now(), enforce=enforce)
    return wh.dq_run_log.read(spark)


def backfill(
    spark: SparkSession, land: Landing, wh: Warehouse, months: list[str] | None = None,
    as_of: dt.datetime | None = None, at: dt.datetime | None = None,
) -> Warehouse:
    """Take the given months, by default all that landed, through Bronze, Silver and Gold one at a
    time (no audits); each month's Silver and fact work covers only that month's trips and the rows
    they compete with."""
    as_of = as_of or wall_clock()
    for ym in land.months() if months is None else months:
        stamp = at or now()
        wh.load_trips(land, ym, stamp)
        wh.load_zones(land, stamp)
        wh.load_weather(land, stamp)
        wh.build_silver_trips(spark, as_of, stamp, year_month=ym)
        wh.build_silver_zones(spark, stamp)
        wh.build_silver_weather(spark, stamp, ym)
        wh.build_gold(spark, stamp, increment=True)
    return wh
