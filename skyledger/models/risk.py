"""Predicts flight delay and cancellation risk from schedule features.

The model is an L2-regularized logistic regression over hashed categorical features. Feature hashing needs no
vocabulary, so the model has a fixed size, and unseen or missing values can be scored like any other.
"""

import json
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize_with_metrics
from skyledger.functions.calendar import distinct_periods_agg
from skyledger.models.holdout import split_periods
from skyledger.operators.measures import DELAY_THRESHOLD_MINUTES

SCORED_MONTHS = 6

FEATURES = (
    "reporting_airline",
    "origin",
    "dest",
    "report_month",
    "weekday",
    "departure_hour",
)
HASH_BUCKETS = 2**14

# Precision of the normal prior on each coefficient, equivalent to a standard deviation of about 0.18 in log-odds.
_PRIOR_PRECISION = 30.0
_ITERATIONS = 20

# Keeps probabilities strictly between 0 and 1, even if the training data contains only one class.
_LOG_ODDS_LIMIT = 14.0


class RiskModel(NamedTuple):
    """The intercept (log-odds of an average flight) and one coefficient per hash bucket."""

    intercept: float
    effects: list[float]

    def probability(self) -> Column:
        """Return the predicted probability as a column expression over ``FEATURES``, without using ML vectors."""
        coefficients = F.from_json(F.lit(json.dumps(self.effects)), "array<double>")
        # HashingTF and SQL's hash both apply MurmurHash3 with the same seed.
        buckets = [
            F.pmod(F.hash(term), F.lit(HASH_BUCKETS)) for term in _hash_features()
        ]
        log_odds = sum(
            (F.get(coefficients, bucket) for bucket in buckets), F.lit(self.intercept)
        )
        return 1 / (
            1
            + F.exp(
                -F.least(
                    F.greatest(log_odds, F.lit(-_LOG_ODDS_LIMIT)),
                    F.lit(_LOG_ODDS_LIMIT),
                )
            )
        )


def fit_risk(examples: DataFrame) -> RiskModel | None:
    """Fit a model on rows with ``FEATURES``, a ``label`` and a ``count`` weight. Return None for empty input."""
    num_flights = examples.selectExpr("sum(count)").first()[0]
    if not num_flights:
        return None
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS)
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_flights,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = regression.fit(
        hasher.transform(examples.withColumn("terms", F.array(*_hash_features())))
    )
    return RiskModel(model.intercept, model.coefficients.toArray().tolist())


def delay_risk(
    flights: DataFrame,
    scored_months: int = SCORED_MONTHS,
    threshold_minutes: int = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return the latest months' arrivals with ``is_delayed`` and ``delay_probability``, training on earlier months."""
    labelled = flights.withColumn(
        "is_delayed", F.expr(f"if(cancelled, NULL, arr_delay >= {threshold_minutes:d})")
    )
    return _fit_and_score(labelled, "is_delayed", "delay_probability", scored_months)


def cancellation_risk(
    flights: DataFrame, scored_months: int = SCORED_MONTHS
) -> DataFrame:
    """Return the latest months' flights with ``cancellation_probability``, training on earlier months."""
    return _fit_and_score(
        flights, "cancelled", "cancellation_probability", scored_months
    )


def _fit_and_score(
    flights: DataFrame, label_col: str, prediction_col: str, scored_months: int
) -> DataFrame:
    """Train and score on flights with a non-null label. Months with only null labels still count in the split."""
    features_df = flights.selectExpr(
        "*",
        "weekday(flight_date) AS weekday",
        "try_cast(crs_dep_time AS int) DIV 100 AS departure_hour",
    )
    # Collapse flights with the same features and label into one weighted example, so training scales with the schedule only.
    examples = features_df.groupBy(
        "report_year", *FEATURES, F.col(label_col).cast("double").alias("label")
    ).count()
    examples, metrics = materialize_with_metrics(
        examples, periods=distinct_periods_agg()
    )
    is_training, is_held_out = split_periods(metrics["periods"], scored_months)
    model = fit_risk(examples.filter(is_training).dropna(subset="label"))
    if model is None:
        return flights.limit(0).withColumn(prediction_col, F.lit(None).cast("double"))
    holdout_df = features_df.filter(is_held_out).dropna(subset=label_col)
    return holdout_df.select(
        *flights.columns, model.probability().alias(prediction_col)
    )


def _hash_features() -> list[Column]:
    return [F.xxhash64(F.lit(name), name) for name in FEATURES]
