"""Stored routing responses to one distance per unordered city pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..operators.latest import latest_per_key

DISTANCE_TEXT = "$.rows[0].elements[0].distance.text"


def distances(responses: DataFrame) -> DataFrame:
    """One distance in kilometres per unordered pair (``city_a`` < ``city_b``, binary order).

    Responses without a distance (no rows, ``ZERO_RESULTS``) are skipped; when a pair was
    requested more than once the latest response with a distance wins.
    """
    parsed = responses.select(
        F.least("city_a", "city_b").alias("city_a"),
        F.greatest("city_a", "city_b").alias("city_b"),
        "requested_at",
        text.parse_distance_km(F.get_json_object("body", DISTANCE_TEXT)).alias("distance_km"),
    ).filter(F.col("distance_km").isNotNull())
    return latest_per_key(parsed, ["city_a", "city_b"], "requested_at").select("city_a", "city_b", "distance_km")


def both_directions(dist: DataFrame) -> DataFrame:
    """The distance table with each pair in both orders, for lookups by (from, to).

    A response naming one city twice is kept once, so no lookup matches two rows.
    """
    return dist.unionByName(dist.filter(F.col("city_a") != F.col("city_b")).select(
        F.col("city_b").alias("city_a"), F.col("city_a").alias("city_b"), "distance_km"
    ))
