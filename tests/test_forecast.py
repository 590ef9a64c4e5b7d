"""The popularity forecast on made-up series, and its error on landed ones."""

import datetime as dt
import math

from reeltrack.plans import forecast, raw
from reeltrack.sources.landings import load_landings

LOADS = [dt.datetime(2026, 1, 1) + dt.timedelta(days=7 * i) for i in range(5)]
SCHEMA = "movie_id long, loaded_at timestamp_ntz, popularity double"


def _forecast(spark, series):
    rows = [(m, at, p) for m, values in series.items() for at, p in zip(LOADS, values) if p != "unlisted"]
    return {r.movie_id: r for r in forecast.popularity_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_steady_growth_goes_on_and_gaps_are_kept(spark):
    grows = lambda start, rate: [math.expm1(start + rate * i) for i in range(5)]
    series = {1: grows(1, 0.1), 2: grows(2, 0.3), 3: [5.0, 5.0, 5.0, None, None], 4: [None] * 5,
              5: ["unlisted"] * 4 + [7.0], 6: [4.0] * 4 + ["unlisted"], 7: [-3.0, float("nan"), 1e308, -1.0, -1.0]}
    got = _forecast(spark, {k: series[k] for k in (3, 4, 5, 6)} | {k: series[k] for k in (1, 2)})
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[3].popularity is None and got[3].last_popularity == 5.0 and got[3].forecast >= 0
    assert got[4].forecast is None and got[4].backtest is None
    assert got[5].last_popularity is None and got[5].backtest is None and got[5].forecast is not None
    assert got[2].forecast > series[2][-1] and got[2].backtest > series[2][-2]
    odd = _forecast(spark, series)
    assert all(math.isfinite(v) and v >= 0 for r in odd.values() for v in (r.backtest, r.forecast) if v is not None)


def test_backtest_does_not_look_at_the_latest_load(spark):
    series = {m: [10.0 + (m * i) % 7 for i in range(5)] for m in range(1, 9)}
    changed = {m: values[:-1] + [1000.0 * m] for m, values in series.items()}
    first, second = _forecast(spark, series), _forecast(spark, changed)
    assert {m: r.backtest for m, r in first.items()} == {m: r.backtest for m, r in second.items()}


def test_backtest_is_near_the_last_value_at_worst(spark, sf001):
    forecasts = forecast.popularity_forecast(raw.listed_movies(load_landings(spark, sf001).listing))
    error = forecast.forecast_errors(forecasts).first()
    assert error.movies > 10 and error.backtest_error <= 0.05 + 1.25 * error.last_popularity_error
