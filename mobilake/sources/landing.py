"""Readers for landed files: monthly trip Parquet, the zone lookup CSV and monthly weather CSV.

Each reader declares its schema, so no scan infers types and a changed file fails loudly.
A landing folder may also hold the landed rows as one table with a ``source_file`` column naming
the file each row came from; ``landed_*`` read that form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilake import schemas

TRIP_FILE_PREFIX = "green_tripdata_"


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed trip Parquet files with their 20 source columns and the file name each row came from."""
    cols = [f for f in schemas.LANDED_TRIPS.fields if f.name != "source_file"]
    df = spark.read.schema(T.StructType(cols)).parquet(path)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_month(spark: SparkSession, root: str, year_month: str) -> DataFrame:
    """The trip files named for a month: ``green_tripdata_YYYY-MM.parquet`` and parts such as
    ``green_tripdata_YYYY-MM-001.parquet``."""
    return read_trip_files(spark, f"{root.rstrip('/')}/{TRIP_FILE_PREFIX}{year_month}*.parquet")


def landed_trips(spark: SparkSession, path: str) -> DataFrame:
    """Landed trip rows kept as one table with a ``source_file`` column."""
    return spark.read.schema(schemas.LANDED_TRIPS).parquet(path)


def of_month(trips: DataFrame, year_month: str) -> DataFrame:
    """Rows of the files that belong to a month: the name holds ``green_tripdata_YYYY-MM``."""
    return trips.filter(F.col("source_file").contains(f"{TRIP_FILE_PREFIX}{year_month}"))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV folder of zone rows, with the path each row came from."""
    df = spark.read.schema(schemas.ZONE_CSV).option("header", True).csv(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def landed_zones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LANDED_ZONES).parquet(path)


def read_strict_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly weather CSV: 14 text columns, empty meaning NULL, failing on a malformed line."""
    df = (
        spark.read.schema(schemas.WEATHER_CSV)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .csv(path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Weather CSV rows kept as one table: the 14 text columns and the file name."""
    df = spark.read.parquet(path)
    expected = [f.name for f in schemas.LANDED_WEATHER.fields]
    if df.columns != expected:
        raise ValueError(f"weather rows must have the columns {expected}, found {df.columns}")
    for f in df.schema.fields:
        if f.dataType != schemas.S:
            raise ValueError(f"weather column {f.name} must be text, found {f.dataType.simpleString()}")
    return df


def landed_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path)


def stamp_lineage(df: DataFrame, at, time_col: str = "ingestion_time") -> DataFrame:
    """Add the load time of the batch."""
    return df.withColumn(time_col, F.lit(at).cast("timestamp"))
