"""Linear regression of arrival delay on departure delay and distance, fitted per carrier in one aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINIMUM_FLIGHTS = 30

# Below this value of 1 - r^2, the two predictors are collinear to within double precision.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_arrival_delay(
    flights: DataFrame, min_flights: int = MINIMUM_FLIGHTS
) -> DataFrame:
    """Return each carrier's least squares coefficients and RMSE for ``arr_delay`` on ``dep_delay`` and ``distance``.

    The normal equations are solved from central moments, which merge across tasks without the precision
    loss of raw sums of squares. The coefficients and RMSE are null if there is no unique solution.
    """
    finite_checks = [
        f"abs({name}) < double('Infinity')"
        for name in ("dep_delay", "arr_delay", "distance")
    ]
    moments = (
        flights.filter(" AND ".join(["NOT cancelled", *finite_checks]))
        .groupBy("reporting_airline")
        .agg(
            F.expr("count(*) AS training_flights"),
            F.expr("avg(dep_delay) AS mean_dep"),
            F.expr("avg(distance) AS mean_miles"),
            F.expr("avg(arr_delay) AS mean_arr"),
            F.expr("var_pop(dep_delay) AS var_dep"),
            F.expr("var_pop(distance) AS var_miles"),
            F.expr("var_pop(arr_delay) AS var_arr"),
            F.expr("covar_pop(dep_delay, distance) AS dep_miles"),
            F.expr("covar_pop(dep_delay, arr_delay) AS dep_arr"),
            F.expr("covar_pop(distance, arr_delay) AS miles_arr"),
            F.expr(
                "min(dep_delay) < max(dep_delay) AND min(distance) < max(distance) AS both_vary"
            ),
        )
        .filter(F.col("training_flights") >= min_flights)
    )
    fits = moments.selectExpr(
        "*",
        "var_dep * var_miles - dep_miles * dep_miles AS determinant",
        f"if(both_vary AND determinant > {_COLLINEARITY_TOLERANCE} * var_dep * var_miles, determinant, NULL) AS divisor",
        "(dep_arr * var_miles - miles_arr * dep_miles) / divisor AS dep_delay_slope",
        "(miles_arr * var_dep - dep_arr * dep_miles) / divisor AS distance_slope",
        "var_arr - dep_delay_slope * dep_arr - distance_slope * miles_arr AS unexplained",
    )
    return fits.selectExpr(
        "reporting_airline",
        "training_flights",
        "mean_arr - dep_delay_slope * mean_dep - distance_slope * mean_miles AS intercept",
        "dep_delay_slope",
        "distance_slope",
        "sqrt(if(unexplained < 0, 0, unexplained)) AS rmse_minutes",
    )
