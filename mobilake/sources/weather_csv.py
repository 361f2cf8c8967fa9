"""Land accepted hourly weather as one CSV per month, never changing a month already landed.

Each month is written under ``<root>/month=YYYY-MM/`` with a header, ISO UTC times ending in
``Z`` and empty text for NULL. A month already on disk is compared with the new rows both ways:
equal means nothing to do, different is an error, so a landed month is immutable evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilake import schemas
from mobilake.operators.merge import filesystem
from mobilake.sources.weather_api import VARIABLES

C = F.col
CSV_COLUMNS = [f.name for f in schemas.WEATHER_CSV.fields]


class MonthChanged(RuntimeError):
    """Raised when new rows would change a month that is already landed."""


def monthly_rows(hourly: DataFrame, latitude: str, longitude: str, series: str) -> DataFrame:
    """Hourly readings as the 14 text columns of a monthly weather CSV."""
    def text(c: str):
        v = C(c)
        return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(v.cast("string"))

    return hourly.select(
        F.date_format("weather_hour", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        *[text(v).alias(v) for v in VARIABLES],
        F.date_format("weather_hour", "yyyy-MM").alias("month"),
        F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude"), F.lit(series).alias("source_series"),
    )


def _read_month(spark: SparkSession, path: str) -> DataFrame:
    cols = [f for f in schemas.WEATHER_CSV.fields if f.name != "month"]
    schema = T.StructType(cols)
    df = spark.read.schema(schema).option("header", True).option("nullValue", "").option("mode", "FAILFAST").csv(path)
    return df


def landed_months(spark: SparkSession, root: str) -> list[str]:
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName().split("=", 1)[1]
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith("month=")
    )


def land_monthly(rows: DataFrame, root: str) -> DataFrame:
    """Write each month of ``rows`` (the 14 CSV columns) unless it is already landed.

    Returns one row per month: its rows and whether it was ``written`` or already ``unchanged``.
    Raises ``MonthChanged`` before writing anything if a landed month would change.
    """
    spark = rows.sparkSession
    root = root.rstrip("/")
    months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]
    existing = set(landed_months(spark, root))
    actions = {}
    for m in months:
        if m not in existing:
            actions[m] = "written"
            continue
        old = _read_month(spark, f"{root}/month={m}")
        new = rows.filter(C("month") == m).drop("month")
        new = new.select(*old.columns)
        if old.exceptAll(new).limit(1).count() or new.exceptAll(old).limit(1).count():
            raise MonthChanged(f"month {m} is already landed with different rows")
        actions[m] = "unchanged"
    fresh = [m for m, a in actions.items() if a == "written"]
    if fresh:
        out = rows.filter(C("month").isin(*fresh)).select(*CSV_COLUMNS)
        (out.repartition("month").write.mode("append").partitionBy("month")
         .option("header", True).option("nullValue", "").option("emptyValue", "").csv(root))
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    act = F.create_map(*[x for m, a in actions.items() for x in (F.lit(m), F.lit(a))])
    return counts.select("month", "rows", act[C("month")].alias("action")).orderBy("month")
