"""On-time performance analyses beyond the published summaries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.calendar import in_periods, collect_periods
from skyledger.operators import anomalies, comparisons, profiles, sequences, sketches
from skyledger.queries import inputs
from skyledger.session import new_workspace_path
from skyledger.sources.tables import read_table


def reissue_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how the reissued months would change each carrier's published metrics."""
    return comparisons.reissue_impact(*_load_original_and_reissued(spark, folder))


def reissued_flight_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the flights added, removed or updated in the reissued months, with the changed fields."""
    return comparisons.diff_flights(*_load_original_and_reissued(spark, folder))


def like_for_like_years(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each carrier year over year, using only the months loaded in both years."""
    return comparisons.compare_year_over_year(
        inputs.load_flight_measures(spark, folder)
    )


def delay_rate_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's year-over-year change in delay rate into per-carrier rate and mix effects."""
    return comparisons.decompose_delay_rate(inputs.load_flight_measures(spark, folder))


def delay_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute carrier delay rates and rankings across a range of delay thresholds."""
    return comparisons.threshold_sweep(inputs.load_flights(spark, folder))


def carrier_route_adjusted_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each carrier's delays with the baseline for the routes and months it flies."""
    return comparisons.compute_route_adjusted_delay(
        inputs.load_flight_measures(spark, folder)
    )


def performance_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the key metrics for every combination of year, season, carrier and origin."""
    return profiles.build_performance_cube(inputs.load_flight_measures(spark, folder))


def departure_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each airport's departure delays by weekday and time of day."""
    return profiles.build_departure_time_profile(
        inputs.load_flight_measures(spark, folder)
    )


def airport_carrier_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly carrier concentration at each airport."""
    return profiles.compute_carrier_shares(inputs.load_flights(spark, folder))


def rolling_airport_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily departures per airport, with rolling 7-day delay and cancellation rates."""
    return profiles.compute_rolling_reliability(
        inputs.load_flight_measures(spark, folder)
    )


def disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when an airport performed far below its baseline, and count the other airports affected."""
    return anomalies.detect_disruption_days(inputs.load_flight_measures(spark, folder))


def chronic_delay_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find services that are mostly delayed or cancelled, with the number of consecutive months."""
    return sequences.find_chronic_delay_streaks(
        inputs.load_flight_measures(spark, folder)
    )


def knock_on_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often an arrival delay propagates to the next leg of the same flight, by carrier and airport."""
    return sequences.compute_delay_propagation(inputs.load_flights(spark, folder))


def route_network_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the routes each carrier added or dropped between consecutive loaded months."""
    return sequences.detect_network_changes(inputs.load_flights(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay by carrier and destination."""
    return sketches.compute_delay_quantiles(inputs.load_flights(spark, folder))


def approx_airport_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches per airport, then use them to estimate distinct destinations and services per year."""
    monthly_df = sketches.build_connectivity_sketches(
        inputs.load_flights(spark, folder)
    )
    sketches_path = new_workspace_path(spark, "sketches")
    monthly_df.write.partitionBy("report_year").parquet(sketches_path)
    return sketches.estimate_yearly_connectivity(
        spark.read.schema(monthly_df.schema).parquet(sketches_path)
    )


def approx_heavy_delay_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of a year's delayed flights."""
    return sketches.find_heavy_delay_routes(inputs.load_flight_measures(spark, folder))


def _load_original_and_reissued(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the original and reissued versions of the accepted flights in the reissued months."""
    # Collect these few months into a literal predicate so the scan can prune all the others.
    is_reissued_period = in_periods(
        collect_periods(read_table(spark, folder, "flight_reissues"))
    )
    return inputs.load_flights(spark, folder).filter(
        is_reissued_period
    ), inputs.load_flights(spark, folder, "flight_reissues")
