"""The API call log: distinct calls, box validation and call summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapextract.functions import xml
from mapextract.functions.geo import valid_box

BOX_COLUMNS = ["minlon", "minlat", "maxlon", "maxlat"]


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id; retried deliveries are exact copies."""
    return calls.dropDuplicates(["call_id"])


def map_calls(calls: DataFrame) -> DataFrame:
    return distinct_calls(calls.where(F.col("call_type") == "map"))


def box_is_valid(check_lon: bool = True) -> F.Column:
    return valid_box(*[F.col(c) for c in BOX_COLUMNS], check_lon=check_lon)


def valid_map_calls(calls: DataFrame) -> DataFrame:
    """Map calls with four finite coordinates, latitudes in [-90, 90], longitudes in [-180, 180]."""
    return map_calls(calls).where(box_is_valid())


def invalid_map_calls(calls: DataFrame) -> DataFrame:
    return map_calls(calls).where(~box_is_valid()).select("call_id")


def distinct_boxes(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate request boxes so a box asked many times is extracted once.

    Returns (boxes: box_id + corners, call_boxes: call_id + box_id); box_id is
    the smallest call_id asking for that box.
    """
    boxes = calls.groupBy(*BOX_COLUMNS).agg(F.min("call_id").alias("box_id"))
    call_boxes = calls.join(boxes, BOX_COLUMNS).select("call_id", "box_id")
    return boxes, call_boxes


def validate_map_calls(calls: DataFrame) -> DataFrame:
    """(call_id, reason, usable) for every distinct map call; the first reason that applies."""
    c = {k: F.col(k) for k in BOX_COLUMNS}
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for v in c.values():
        any_null = any_null | v.isNull()
        any_nan = any_nan | F.isnan(v)
    lat_bad = ~(c["minlat"].between(-90.0, 90.0) & c["maxlat"].between(-90.0, 90.0))
    lon_bad = ~(c["minlon"].between(-180.0, 180.0) & c["maxlon"].between(-180.0, 180.0))
    reason = (
        F.when(any_null, "null_coordinate")
        .when(any_nan, "nan_coordinate")
        .when(lat_bad, "latitude_out_of_range")
        .when(lon_bad, "longitude_out_of_range")
        .when((c["minlon"] > c["maxlon"]) | (c["minlat"] > c["maxlat"]), "swapped")
        .when((c["minlon"] == c["maxlon"]) | (c["minlat"] == c["maxlat"]), "zero_area")
        .otherwise("ok")
    )
    return map_calls(calls).select(
        "call_id", reason.alias("reason"), reason.isin("ok", "swapped", "zero_area").alias("usable")
    )


def bounds_lines(calls: DataFrame) -> DataFrame:
    """(call_id, line): the bounds element of each map call with four non-null coordinates."""
    return (
        map_calls(calls)
        .where(F.col("minlon").isNotNull() & F.col("minlat").isNotNull() & F.col("maxlon").isNotNull()
               & F.col("maxlat").isNotNull())
        .select("call_id", xml.bounds_xml(*[F.col(k) for k in BOX_COLUMNS]).alias("line"))
    )


def call_status_report(calls: DataFrame) -> DataFrame:
    late = F.col("logged_at") > F.col("requested_at") + F.expr("INTERVAL 10 MINUTES")
    return (
        distinct_calls(calls)
        .groupBy("call_type", "client", "status")
        .agg(
            F.count("*").alias("calls"),
            F.count(F.when(late, True)).alias("late"),
            F.sum(F.col("duration_ms").cast("bigint")).alias("total_ms"),
        )
    )


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (call_type, client): exact count and approximate p50, p95, p99 of duration_ms
    for successful calls, from mergeable quantile sketches (no sort of a whole group)."""
    ok = distinct_calls(calls).where(F.col("status") == 200)
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("call_type", "client").agg(F.count("*").alias("n"), q.alias("q")).select(
        "call_type", "client", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# Reference SQL (DuckDB) for the call-log summaries.
CALL_STATUS_REPORT_SQL = """
WITH c AS (SELECT DISTINCT * FROM api_calls)
SELECT call_type, client, status, count(*) AS calls,
  count(*) FILTER (WHERE logged_at > requested_at + INTERVAL 10 MINUTE) AS late,
  sum(duration_ms) AS total_ms
FROM c GROUP BY call_type, client, status
"""

VALIDATE_MAP_CALLS_SQL = """
WITH c AS (SELECT DISTINCT call_id, minlon, minlat, maxlon, maxlat FROM api_calls WHERE call_type = 'map'),
r AS (
  SELECT call_id, CASE
    WHEN minlon IS NULL OR minlat IS NULL OR maxlon IS NULL OR maxlat IS NULL THEN 'null_coordinate'
    WHEN isnan(minlon) OR isnan(minlat) OR isnan(maxlon) OR isnan(maxlat) THEN 'nan_coordinate'
    WHEN NOT (minlat BETWEEN -90 AND 90 AND maxlat BETWEEN -90 AND 90) THEN 'latitude_out_of_range'
    WHEN NOT (minlon BETWEEN -180 AND 180 AND maxlon BETWEEN -180 AND 180) THEN 'longitude_out_of_range'
    WHEN minlon > maxlon OR minlat > maxlat THEN 'swapped'
    WHEN minlon = maxlon OR minlat = maxlat THEN 'zero_area'
    ELSE 'ok' END AS reason
  FROM c
)
SELECT call_id, reason, reason IN ('ok', 'swapped', 'zero_area') AS usable FROM r
"""
