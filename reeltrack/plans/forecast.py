"""Forecast of each movie's popularity at the next load.

Popularity moves by ratios, so the model works on ``ln(1 + popularity)``: a movie's next change
is a line over its last change, fitted by least squares to every pair of changes in the history.
The same method is held against the latest load, with a line fitted to the loads before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keeps forecasts finite, whatever was fetched.
HIGHEST = 1e300


def _level(popularity: Column) -> Column:
    """``ln(1 + popularity)``, with negative values and NaN read as 0."""
    return F.log1p(F.least(F.greatest(F.nanvl(popularity, F.lit(0.0)), F.lit(0.0)), F.lit(HIGHEST)))


def _line(target: Column, name: str) -> list[Column]:
    """Slope and intercept, 0 where too few changes are known to fit them."""
    return [F.coalesce(f(target, F.col("last_change")), F.lit(0.0)).alias(f"{name}_{part}")
            for part, f in (("slope", F.regr_slope), ("shift", F.regr_intercept))]


def popularity_forecast(movies: DataFrame) -> DataFrame:
    """Per movie of the latest load in ``movies`` (movie_id, loaded_at, popularity): popularity,
    last_popularity (the last one known before), backtest (the latest load as forecast from
    the loads before it alone) and forecast (the load to come)."""
    latest = movies.agg(F.max("loaded_at")).scalar()
    dated = movies.select("movie_id", "loaded_at", "popularity", latest.alias("latest"))
    by_load = Window.partitionBy("movie_id").orderBy("loaded_at")
    level = _level(F.col("popularity"))
    steps = (dated.where(F.col("popularity").isNotNull())
             .withColumn("last_change", F.coalesce(level - F.lag(level).over(by_load), F.lit(0.0)))
             .withColumn("next_change", F.lead(level).over(by_load) - level)
             .withColumn("next_load", F.lead("loaded_at").over(by_load)))
    lines = steps.agg(*_line(F.when(F.col("next_load") < F.col("latest"), F.col("next_change")), "before"),
                      *_line(F.col("next_change"), "all")).select(F.struct("*")).scalar()

    state = F.struct("popularity", "last_change")
    is_latest = F.col("loaded_at") == F.col("latest")
    known = steps.groupBy("movie_id").agg(
        F.max_by(state, F.when(~is_latest, F.col("loaded_at"))).alias("earlier"),
        F.max_by(state, "loaded_at").alias("newest"))
    ahead = lambda at, line: F.least(F.lit(HIGHEST), F.expm1(F.greatest(F.lit(0.0), (
        _level(F.col(f"{at}.popularity")) + F.col(f"lines.{line}_shift") + F.col(f"lines.{line}_slope") * F.col(f"{at}.last_change")))))
    return (dated.where(is_latest).select("movie_id", "popularity").join(known, "movie_id", "left").withColumn("lines", lines)
            .select("movie_id", "popularity", F.col("earlier.popularity").alias("last_popularity"),
                    F.when(F.col("earlier").isNotNull(), ahead("earlier", "before")).alias("backtest"),
                    F.when(F.col("newest").isNotNull(), ahead("newest", "all")).alias("forecast")))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the backtest's root mean square error in ``ln(1 + popularity)`` over ``movies``,
    beside that of repeating each movie's last value."""
    error = lambda guess: F.sqrt(F.avg(F.pow(_level(F.col(guess)) - _level(F.col("popularity")), F.lit(2)))).alias(f"{guess}_error")
    return (forecasts.where("popularity >= 0 and last_popularity >= 0")
            .agg(F.count("*").alias("movies"), error("backtest"), error("last_popularity")))
