"""Risk that an active device stays away, learned from past weeks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.plans.ingest import startups
from logbeam.session import cut_lineage

WEEK = 7


def device_habits(days: DataFrame, log_start: date | None, as_of: str, weeks_back: int = 0) -> DataFrame:
    """How each device active in the week up to a date behaved until then.

    `days` holds startups per device and date.  The week ends `weeks_back` weeks
    before `as_of`.  `habits` are how often it started, per day since `log_start` so
    that weeks with a short and a long past compare, and the days since the last start.  `lost` says whether the device
    stayed away in the next week.
    """
    end = F.date_sub(F.lit(as_of).cast("date"), WEEK * weeks_back)
    ago = F.date_diff(end, "log_date")
    past = ago >= 0
    per = days.groupBy("mid").agg(
        F.sum(F.when(past, F.col("lines"))).alias("lines"), F.min(F.when(past, ago)).alias("last"),
        (F.count_if(ago.between(-WEEK, -1)) == 0).cast("double").alias("lost"))
    length = F.greatest(F.date_diff(end, F.lit(log_start).cast("date")) + 1, F.lit(1))
    habits = F.array(F.log(F.col("lines") / length), F.col("last").cast("double"))
    return per.where(F.col("last") < WEEK).select("mid", habits.alias("habits"), "lost")


def device_churn_job(spark: SparkSession, base: str, as_of: str = "2024-03-24", past_weeks: int = 2,
                     starts: DataFrame | None = None) -> DataFrame:
    """Per device active in the week up to `as_of`, the chance that it stays away in the next.

    A logistic regression learns from the weeks before, whose outcome is known by
    `as_of`; later lines are not used.  Without any such week all risks are 0.5.
    """
    until = startups(spark, base, starts).where(F.col("log_date") <= F.lit(as_of).cast("date"))
    days = cut_lineage(until.groupBy("mid", "log_date").agg(F.count(F.lit(1)).alias("lines")))
    log_start = days.agg(F.min("log_date")).first()[0]
    now = device_habits(days, log_start, as_of).select("mid", array_to_vector("habits").alias("features"))
    known = device_habits(days, log_start, as_of, 1)
    for back in range(2, past_weeks + 1):
        known = known.unionByName(device_habits(days, log_start, as_of, back))
    known = cut_lineage(known.select(array_to_vector("habits").alias("features"), "lost"))
    if known.isEmpty():
        return now.select("mid", F.lit(0.5).alias("risk"))
    model = LogisticRegression(labelCol="lost", regParam=0.01).fit(known)
    return model.transform(now).select("mid", F.get(vector_to_array("probability"), F.lit(1)).alias("risk"))
