"""Where the popularity of songs is heading: robust trends, and forecasts.

Both work on one value per song and day, so the series of a song is bounded by the
calendar and is handled as one array, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.plans.observations import observations

TREND_DAYS, FORECAST_DAYS = 56, 28
#: Weights of the newest value that smoothing may use; 1 repeats the last known value.
WEIGHTS = [1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05]


def daily_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(song_id, day, popularity)``: the greatest popularity seen that day."""
    seen = observations(spark, tables_dir, ["track.id", "track.popularity"])
    return seen.select(F.col("item.track.id").alias("song_id"), "day", F.col("item.track.popularity").alias("p")).where(
        "song_id IS NOT NULL AND p IS NOT NULL").groupBy("song_id", "day").agg(F.max("p").alias("popularity"))


def _series(daily: DataFrame) -> DataFrame:
    return daily.groupBy("song_id").agg(F.array_sort(F.collect_list(F.struct("day", "popularity"))).alias("series"))


def popularity_trends(daily: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Median slope over all pairs of a song's days in the last ``days`` days, per week.

    A few odd values don't move the median, and adding a constant to a song changes nothing.
    """
    latest = daily.agg(F.max("day")).scalar()
    series = _series(daily.where(F.col("day") > F.date_sub(latest, days))).where(F.size("series") >= 2)
    slopes = F.flatten(F.transform("series", lambda a, i: F.transform(
        F.slice("series", i + 2, F.size("series")),
        lambda b: (b["popularity"] - a["popularity"]) / F.date_diff(b["day"], a["day"]))))
    middle = lambda up: F.get("slopes", F.floor((F.size("slopes") - 1 + up) / 2).cast("int"))
    last = F.element_at("series", -1)
    return series.withColumn("slopes", F.array_sort(slopes)).select(
        "song_id", F.size("series").cast("bigint").alias("days"), last["day"].alias("last_day"),
        last["popularity"].alias("last_popularity"), (7 * (middle(0) + middle(1)) / 2).alias("trend_per_week"))


def song_popularity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity trend of every song over the last eight weeks of observations."""
    return popularity_trends(daily_popularity(spark, tables_dir))


def _smoothed(weight: float) -> Column:
    """Exponentially smoothed level of a song at the end of its series."""
    first = F.get("series", F.lit(0))["popularity"].cast("double")
    return F.aggregate("series", first, lambda level, at: level + weight * (at["popularity"] - level))


def forecast_popularity(daily: DataFrame, cutoff: Column, weights: list[float] = WEIGHTS) -> DataFrame:
    """``(song_id, last_known, forecast)`` from the days up to ``cutoff`` alone.

    A forecast is the smoothed level of the song. How much the newest value weighs is
    learned for all songs together: each weight forecasts the last four weeks before the
    cutoff from the days before them, and the one that is least off there is used.
    """
    known = daily.where(F.col("day") <= cutoff)
    start = F.date_sub(cutoff, FORECAST_DAYS)
    trial = _series(known.where(F.col("day") <= start)).select("song_id", *[
        _smoothed(w).alias(f"w{i}") for i, w in enumerate(weights)]).join(known.where(F.col("day") > start), "song_id")
    errors = trial.agg(*[F.avg(F.abs(F.col(f"w{i}") - F.col("popularity"))) for i in range(len(weights))]).first()
    best = min(range(len(weights)), key=lambda i: (errors[i] is None, errors[i] or 0.0, i))
    return _series(known).select("song_id", F.element_at("series", -1)["popularity"].alias("last_known"),
                                 _smoothed(weights[best]).alias("forecast"))


def popularity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for the last four weeks beside what was then observed."""
    daily = daily_popularity(spark, tables_dir).persist()
    cutoff = F.date_sub(F.lit(daily.agg(F.max("day")).first()[0]), FORECAST_DAYS)
    return daily.where(F.col("day") > cutoff).join(forecast_popularity(daily, cutoff), "song_id").select(
        "song_id", "day", F.col("popularity").alias("actual"), "last_known", "forecast")
