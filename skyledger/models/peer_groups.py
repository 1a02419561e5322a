"""Clusters airports by size, connectivity and reliability for comparison with similar airports."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import run_in_parallel, materialize_with_metrics
from skyledger.operators.measures import roll_up, build_measure_aggregates

PEER_GROUPS = 4
MINIMUM_RESULTS = 30

_FEATURES = (
    "ln(scheduled_departures)",
    "unique_destinations",
    "departure_delay_rate",
    "departure_cancellation_rate",
)

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def assign_peer_groups(
    tallies: DataFrame,
    num_groups: int = PEER_GROUPS,
    min_results: int = MINIMUM_RESULTS,
) -> DataFrame:
    """Return each origin's yearly metrics and ``peer_group``, with groups numbered by ascending airport size."""
    profiles = (
        roll_up(tallies, ["report_year", F.col("origin").alias("airport"), "dest"])
        .groupBy("report_year", "airport")
        .agg(
            *build_measure_aggregates(
                ["departure_result_flights", "scheduled_departures"]
            ),
            F.expr("count(*) AS unique_destinations"),
            *build_measure_aggregates(
                ["departure_delay_rate", "departure_cancellation_rate"]
            ),
        )
        .filter(F.col("departure_result_flights") >= min_results)
        .drop("departure_result_flights")
    )
    profiles, metrics = materialize_with_metrics(
        profiles,
        profiles=F.count("*"),
        means=F.array(*[F.expr(f"avg({feature})") for feature in _FEATURES]),
        spreads=F.array(
            *[F.expr(f"if(min({x}) < max({x}), stddev_pop({x}), 0)") for x in _FEATURES]
        ),
    )
    if not metrics["profiles"] or not any(metrics["spreads"]):
        return profiles.withColumn("peer_group", F.lit(0))

    scaled_features = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(
            _FEATURES, metrics["means"], metrics["spreads"], strict=True
        )
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    fit_tasks = [
        partial(KMeans(k=num_groups, seed=seed, maxIter=100, tol=1e-3).fit, features_df)
        for seed in _SEEDS
    ]
    model = min(
        run_in_parallel(tallies.sparkSession, *fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )

    predictions = model.transform(features_df)
    avg_sizes = dict(
        predictions.groupBy("prediction")
        .agg(F.avg(F.expr(_FEATURES[0])))
        .take(num_groups)
    )
    peer_group = (
        F.array_position(
            F.lit(sorted(avg_sizes, key=avg_sizes.get)), F.col("prediction")
        )
        - 1
    ).cast("int")
    return predictions.select(*profiles.columns, peer_group.alias("peer_group"))
