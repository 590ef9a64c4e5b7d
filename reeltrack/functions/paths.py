"""Request paths of the keyed endpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENDPOINTS = ("details", "credits")


def request_path(endpoint: str, movie_id: Column) -> Column:
    """``movie/{id}`` for details and ``movie/{id}/credits`` for credits."""
    base = F.concat(F.lit("movie/"), movie_id.cast("string"))
    if endpoint == "details":
        return base
    if endpoint == "credits":
        return F.concat(base, F.lit("/credits"))
    raise ValueError(f"unknown endpoint {endpoint!r}")
