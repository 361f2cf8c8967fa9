"""Hourly weather API responses: validate, identify and unpack into one row per UTC hour.

A response holds a start instant, an interval and one array per requested variable. It is
accepted only when the interval is an hour, every variable is present and every array has one
value per hour of ``[start, end)``. Unpacking is a generator over the zipped arrays, so each
response expands inside the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col
HOUR_S = 3600

# The requested hourly variables, in request order.
VARIABLES = [
    "temperature_2m", "apparent_temperature", "precipitation_probability", "rain", "weather_code",
    "cloud_cover", "visibility", "wind_speed_10m", "wind_gusts_10m",
]


def expected_hours() -> Column:
    return ((C("end_epoch") - C("start_epoch")) / HOUR_S).cast("bigint")


def rejection(variables: Sequence[str] = VARIABLES) -> Column:
    """Why a response is rejected, or NULL when it is accepted."""
    n = expected_hours()
    ragged = ~F.forall(C("values"), lambda a: F.size(a) == n)
    return (
        F.when(C("interval_s") != HOUR_S, F.lit("interval is not one hour"))
        .when(F.size(C("values")) != len(variables), F.lit("wrong number of variables"))
        .when((C("end_epoch") - C("start_epoch")) % HOUR_S != 0, F.lit("span is not whole hours"))
        .when(ragged, F.lit("an array does not have one value per hour"))
    )


def batch_ids(responses: DataFrame) -> DataFrame:
    """Identify each landed payload: SHA-256 of the request text followed by the payload's SHA-256."""
    return responses.withColumn("batch_id", F.sha2(F.concat(C("request_json"), F.sha2(C("payload"), 256)), 256))


def unpack_hourly(responses: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """One row per accepted response and hour, with the variables as columns."""
    ok = batch_ids(responses).filter(rejection(variables).isNull())
    zipped = F.arrays_zip(*[C("values")[i].alias(v) for i, v in enumerate(variables)])
    rows = ok.select("response_id", "batch_id", "start_epoch", F.posexplode(zipped).alias("k", "m"))
    return rows.select(
        "response_id", "batch_id",
        F.timestamp_seconds(C("start_epoch") + C("k") * HOUR_S).alias("weather_hour"),
        *[C(f"m.{v}").cast("double").alias(v) for v in variables],
    )


def response_report(responses: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Per response: accepted or the reason it is not, and expected, actual and duplicate hours."""
    checked = batch_ids(responses).withColumn("reason", rejection(variables))
    hours = unpack_hourly(responses, variables).groupBy("response_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("weather_hour").alias("actual_hours")
    )
    j = checked.join(hours, "response_id", "left")
    return j.select(
        "response_id", "batch_id",
        C("reason").isNull().alias("accepted"),
        "reason",
        expected_hours().alias("expected_hours"),
        F.coalesce(C("actual_hours"), F.lit(0)).cast("bigint").alias("actual_hours"),
        F.coalesce(C("rows") - C("actual_hours"), F.lit(0)).cast("bigint").alias("duplicate_hours"),
    )


def requested_hours(responses: DataFrame) -> DataFrame:
    """Every UTC hour that a request asked for, once: ``start_date`` 00:00 to ``end_date`` 23:00.

    A request without both dates asks for nothing.
    """
    day = lambda name: F.try_to_timestamp(request_field(name), F.lit("yyyy-MM-dd"))
    asked = responses.select(day("start_date").alias("first"), (day("end_date") + F.expr("interval 23 hours")).alias("last")).distinct()
    hours = F.sequence("first", "last", F.expr("interval 1 hour"))
    return asked.filter(C("first") <= C("last")).select(F.explode(hours).alias("weather_hour")).distinct()


def series_faults(responses: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Hours that the accepted responses taken together miss or repeat: (weather_hour, readings).

    Expected are the hours that any response, accepted or not, was requested for. A missing hour has
    0 readings, one that several responses hold has as many, whether it was requested or not.
    """
    hour = F.date_trunc("hour", "weather_hour").alias("weather_hour")
    seen = unpack_hourly(responses, variables).groupBy(hour).agg(F.count(F.lit(1)).alias("__n"))
    readings = F.coalesce(C("__n"), F.lit(0)).cast("bigint").alias("readings")
    return requested_hours(responses).join(seen, "weather_hour", "full").select("weather_hour", readings).filter(C("readings") != 1)


def series_gaps(responses: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Hours of the combined series that need a look before it is loaded, and who delivered them.

    ``problem`` is ``unrequested`` for a delivered hour that no request asked for, ``missing`` for a requested
    one that no accepted response delivered, and ``repeated`` for one delivered more than once.
    ``readings_differ`` tells whether its deliveries disagree in any measure (NULLs equal).
    """
    reading = F.struct(*variables)
    seen = unpack_hourly(responses, variables).groupBy("weather_hour").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sort_array(F.collect_set("response_id")).alias("response_ids"), (F.min(reading) != F.max(reading)).alias("readings_differ")
    )
    asked = requested_hours(responses).withColumn("asked", F.lit(True))
    problem = F.when(C("asked").isNull(), "unrequested").when(C("deliveries").isNull(), "missing").when(C("deliveries") > 1, "repeated")
    return asked.join(seen, "weather_hour", "full").select(
        "weather_hour", problem.alias("problem"), F.coalesce("deliveries", F.lit(0).cast("long")).alias("deliveries"),
        F.coalesce("response_ids", F.array().cast("array<bigint>")).alias("response_ids"), F.coalesce("readings_differ", F.lit(False)).alias("readings_differ"),
    ).filter("problem IS NOT NULL")


def request_field(name: str) -> Column:
    """A top-level field of the request JSON as text."""
    return F.get_json_object(C("request_json"), f"$.{name}")
