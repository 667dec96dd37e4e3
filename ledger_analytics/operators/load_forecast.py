"""Expected garments per service and day, to plan shifts.

A service's level is its mean daily load over the last twelve weeks.  How busy each day
of the week is comes from all services over the last year, as one service alone has too
few garments to tell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ledger_analytics.session import stored

LEVEL_DAYS = 84
# A new service's level is taken over its own days, but not fewer than these.
LEAST_DAYS = 28
PROFILE_DAYS = 364


def daily_loads(items: DataFrame, sales: DataFrame) -> DataFrame:
    """(service_id, day, load): quantity of all lines by the day of their sale."""
    days = sales.select(F.col("id").alias("sale_id"), F.col("created_at").cast("date").alias("day"))
    return (items.select("sale_id", "service_id", "quantity").join(days, "sale_id")
            .groupBy("service_id", "day").agg(F.sum("quantity").alias("load")))


def forecast_loads(loads: DataFrame, as_of: list[dt.date], horizon: int = 28) -> DataFrame:
    """Forecast from each date for the ``horizon`` days after it, from loads up to that date only.

    Every service with a load up to the date is forecast.
    """
    loads = stored(loads, "daily-loads")
    dates = F.array(*[F.lit(date) for date in as_of])
    seen = loads.select("*", F.explode(F.filter(dates, lambda date: date >= F.col("day"))).alias("as_of"))
    age = F.datediff("as_of", "day")
    level = seen.groupBy("as_of", "service_id").agg(
        (F.coalesce(F.sum(F.when(age < LEVEL_DAYS, F.col("load"))), F.lit(0)).cast("double")
         / F.least(F.greatest(F.max(age) + 1, F.lit(LEAST_DAYS)), F.lit(LEVEL_DAYS))).alias("level"))
    share = F.col("load").cast("double") / F.sum("load").over(Window.partitionBy("as_of")).cast("double")
    profile = (seen.filter(age < PROFILE_DAYS).groupBy("as_of", F.weekday("day").alias("weekday"))
               .agg(F.sum("load").alias("load")).filter("load > 0")
               .select("as_of", "weekday", (share * 7).alias("factor")))
    days = level.select("*", F.explode(F.sequence(F.date_add("as_of", 1), F.date_add("as_of", horizon))).alias("day"))
    return days.withColumn("weekday", F.weekday("day")).join(profile, ["as_of", "weekday"], "left").select(
        "as_of", "service_id", "day",
        F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0)).alias("forecast"))
