"""The zone lookup through the layers: landed CSV -> Bronze (insert-only) -> Silver -> dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import clean, dedup, merge
from mobilake.sources import landing

LANDING_NAMES = {"location_id": "LocationID", "borough": "Borough", "zone": "Zone"}


def bronze_rows(landed: DataFrame, at) -> DataFrame:
    """Lookup rows renamed and stamped; text is kept as landed, lineage is the file name."""
    renamed = clean.conform(landing.stamp_lineage(landed, at), LANDING_NAMES, schemas.BRONZE_ZONES)
    return renamed.withColumn("source_file", clean.last_path_segment("source_file"))


def load_zones(table: merge.Table, landed: DataFrame, at) -> None:
    """Insert rows whose id is not in the table yet (NULL ids match each other).

    The load does not deduplicate its own input: a first load keeps every row.
    """
    merge.insert_missing(table, bronze_rows(landed, at), ["location_id"], null_safe=True)


def silver_rows(bronze: DataFrame, at) -> DataFrame:
    """One trimmed row per non-NULL id; the row from the greatest file name (later load) wins."""
    rows = bronze.filter(F.col("location_id").isNotNull()).withColumn(
        "source_file", clean.last_path_segment("source_file")
    )
    latest = dedup.keep_latest(rows, ["location_id"], "source_file")
    trimmed = clean.trim_text(latest, ["borough", "zone", "service_zone"]).withColumnRenamed("zone", "zone_name")
    return trimmed.withColumn("silver_at", F.lit(at).cast("timestamp")).select(
        *[f.name for f in schemas.SILVER_ZONES.fields]
    )


def build_silver(table: merge.Table, bronze: DataFrame, at) -> None:
    """Full replace of the Silver zone table."""
    table.replace(silver_rows(bronze, at))


def dim_rows(silver: DataFrame) -> DataFrame:
    """Zone dimension rows: unknown borough and service-zone labels folded to ``Unknown``."""
    return silver.select(
        "location_id",
        clean.fold_unknown("borough").alias("borough"),
        "zone_name",
        clean.fold_unknown("service_zone").alias("service_zone"),
    )


def build_dim(table: merge.Table, silver: DataFrame) -> None:
    """Type-1 upsert on ``location_id``: a changed label overwrites, nothing is deleted."""
    merge.upsert(table, dim_rows(silver), ["location_id"], null_safe=False)
