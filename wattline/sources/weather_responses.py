"""Packed weather responses: per point, a time axis and one value array per variable.

A response row joins its request by ``request_id``; the request lists the
points (``location_ids``) and variable names in response order.  Unpacking
explodes the axis positions of each response inside Spark; nothing is decoded
outside the engine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw weather measures by resolution: (measure, variable name in the request).
HOURLY_VARIABLES = (
    ("temperature_2m", "temperature_2m"), ("wind_speed", "wind_speed_100m"),
    ("wind_direction", "wind_direction_100m"), ("snowfall", "snowfall"),
    ("precipitation", "precipitation"), ("shortwave_radiation", "shortwave_radiation"),
    ("direct_radiation", "direct_radiation"), ("diffuse_radiation", "diffuse_radiation"),
)
QUARTER_HOURLY_VARIABLES = (
    ("temperature_2m", "temperature_2m"), ("wind_speed", "wind_speed_80m"),
    ("wind_direction", "wind_direction_80m"), ("snowfall", "snowfall"),
    ("precipitation", "precipitation"), ("shortwave_radiation", "shortwave_radiation"),
    ("direct_radiation", "direct_radiation"), ("diffuse_radiation", "diffuse_radiation"),
)
VARIABLES_BY_RESOLUTION = {"hourly": HOURLY_VARIABLES, "minutely_15": QUARTER_HOURLY_VARIABLES}
MEASURES = tuple(m for m, _ in HOURLY_VARIABLES)


def with_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach each response's request and a rejection ``reason`` (NULL when unpackable).

    Reasons, first that applies: ``no_request``, ``bad_index`` (position outside
    the request's points), ``variable_count`` (number of arrays differs from the
    request's variables) and ``length`` (an array's length differs from
    ``(time_end - time) / step``).
    """
    req = requests.select("request_id", "resolution", "location_ids",
                          F.col("variables").alias("variable_names"), F.lit(True).alias("_found"))
    joined = responses.join(req, on="request_id", how="left")
    span = F.col("time_end") - F.col("time")
    bad_length = F.exists("variables", lambda arr: F.coalesce(
        F.size(arr).cast("long") * F.col("step") != span, F.lit(True)))
    reason = (F.when(F.col("_found").isNull(), F.lit("no_request"))
              .when((F.col("location_index") < 0) |
                    (F.col("location_index") >= F.size("location_ids")), F.lit("bad_index"))
              .when(F.size("variables") != F.size("variable_names"), F.lit("variable_count"))
              .when((F.col("step") <= 0) | bad_length, F.lit("length")))
    return joined.withColumn("reason", reason).drop("_found")


def rejected_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per stored response that cannot be unpacked, with the reason."""
    return (with_requests(responses, requests).where(F.col("reason").isNotNull())
            .select("request_id", "location_index", "reason"))


def _accepted(responses: DataFrame, requests: DataFrame) -> DataFrame:
    checked = with_requests(responses, requests).where(F.col("reason").isNull())
    return checked.withColumns({
        "location_id": F.element_at("location_ids", F.col("location_index") + 1),
        "n_steps": ((F.col("time_end") - F.col("time")) / F.col("step")).cast("int"),
    })


def _value(arr: Column, pos: Column) -> Column:
    value = F.try_element_at(arr, pos + 1)
    return F.when(~F.isnan(value), value).cast("float")


def unpack_long(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per axis position and variable of every unpackable response.

    ``date`` is ``time + i * step`` seconds; NaN values become NULL.  A response
    stored twice gives its rows twice.
    """
    accepted = _accepted(responses, requests).where(F.col("n_steps") > 0)
    per_variable = accepted.select(
        "request_id", "location_id", "resolution", "time", "step", "n_steps",
        F.posexplode(F.arrays_zip(F.col("variable_names").alias("variable"),
                                  F.col("variables").alias("values"))).alias("_j", "_v"))
    per_step = per_variable.select(
        "request_id", "location_id", "resolution", "time", "step",
        F.col("_v.variable").alias("variable"), F.col("_v.values").alias("_values"),
        F.explode(F.sequence(F.lit(0), F.col("n_steps") - 1)).alias("_i"))
    return per_step.select(
        "request_id", "location_id", "resolution",
        F.timestamp_seconds(F.col("time") + F.col("_i") * F.col("step")).alias("date"),
        "variable", _value(F.col("_values"), F.col("_i")).alias("value"))


def _measure_array(name_by_resolution: Mapping[str, str]) -> Column:
    """The value array of a measure, chosen by the request's resolution and variable name."""
    expr = None
    for resolution, name in name_by_resolution.items():
        pos = F.array_position("variable_names", F.lit(name)).cast("int")
        arr = F.when(pos > 0, F.try_element_at("variables", pos))
        cond = F.col("resolution") == F.lit(resolution)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def unpack_wide(responses: DataFrame, requests: DataFrame, points: DataFrame | None = None,
                variables: Mapping[str, Sequence[tuple[str, str]]] = VARIABLES_BY_RESOLUTION,
                ) -> DataFrame:
    """One row per unpackable response and axis position with the eight measures by name.

    Wind speed and direction come from the 100 m variables of hourly requests and
    the 80 m variables of 15-minute requests.  A measure the request does not list
    is NULL.  ``city`` comes from ``points`` by ``location_id`` (NULL when absent).
    """
    accepted = _accepted(responses, requests).where(F.col("n_steps") > 0)
    arrays = {}
    for measure in MEASURES:
        names = {res: dict(pairs)[measure] for res, pairs in variables.items()}
        arrays[f"_a_{measure}"] = _measure_array(names)
    steps = accepted.select(
        "request_id", "resolution", "location_id", "time", "step",
        *[a.alias(n) for n, a in arrays.items()],
        F.explode(F.sequence(F.lit(0), F.col("n_steps") - 1)).alias("_i"))
    rows = steps.select(
        "request_id", "resolution", "location_id",
        F.timestamp_seconds(F.col("time") + F.col("_i") * F.col("step")).alias("date"),
        *[_value(F.col(f"_a_{m}"), F.col("_i")).alias(m) for m in MEASURES])
    if points is not None:
        rows = rows.join(points.select("location_id", "city"), on="location_id", how="left")
    else:
        rows = rows.withColumn("city", F.lit(None).cast("string"))
    return rows.select("request_id", "resolution", "location_id", "city", "date", *MEASURES)
