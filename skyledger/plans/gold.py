"""Publishes reconciled bundles of summary tables from a single flight scan, with one shared commit record per month."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import run_in_parallel, partitioned
from skyledger.functions.calendar import season
from skyledger.operators.catalog import SUMMARIES, shared_grain
from skyledger.operators.measures import roll_up, summarize, with_additive_measures
from skyledger.operators.reconciliation import (
    RECONCILIATION_RULES,
    ReconciliationRule,
    get_rules_for_tables,
    compute_table_totals,
)
from skyledger.operators.scores import (
    AIRPORT_WEIGHTS,
    ROUTE_WEIGHTS,
    format_score_formula,
)
from skyledger.operators.summaries import (
    COUNT_MEASURES,
    to_additive_measures,
    season_summary,
)
from skyledger.plans.options import DEFAULT_OPTIONS, Options
from skyledger.plans.runs import StageRun, build_count_map, read_shared_input
from skyledger.plans.stages import (
    ANALYTICS_GOLD,
    CARRIER_GOLD,
    ENRICHED,
    FLIGHT_SILVER,
    MONTH,
    PERIOD_GOLD,
    SEASON_KEY,
    Stage,
)
from skyledger.plans.store import Store
from skyledger.schemas import PERIOD_SCHEMA

NO_FLIGHTS = "no_accepted_flights"

# Lets the aggregation over the stored tables also return each season's expected flight count.
_SEASON_INPUT_RULES = {
    "season_input_rows": ReconciliationRule(
        "seasons", "season_input_rows", "season_input_rows"
    )
}

_RATE_FORMULAS = {
    "arrival_delay_rate": "delayed_flights / arrival_result_flights",
    "cancellation_rate": "cancelled_flights / scheduled_flights",
}
_SCORE_FORMULAS = {
    "route_score": format_score_formula(ROUTE_WEIGHTS),
    "airport_score": format_score_formula(AIRPORT_WEIGHTS),
}


def publish_summaries(
    store: Store, options: Options = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Publish the carrier and analytics bundles from one scan of the enriched flights. Returns reports by stage name."""
    return _publish(
        store, [CARRIER_GOLD, ANALYTICS_GOLD], ENRICHED, "enriched_flights", options
    )


def publish_carrier_summary(
    store: Store, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish each carrier's monthly summary from the enriched flights."""
    return _publish(store, [CARRIER_GOLD], ENRICHED, "enriched_flights", options)[
        CARRIER_GOLD.name
    ]


def publish_analytics(store: Store, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Publish the eight month, season, airport, route, cancellation, connectivity and score tables."""
    return _publish(store, [ANALYTICS_GOLD], ENRICHED, "enriched_flights", options)[
        ANALYTICS_GOLD.name
    ]


def publish_period_summaries(
    store: Store, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the month, season and cancellation summaries directly from the validated flights."""
    return _publish(store, [PERIOD_GOLD], FLIGHT_SILVER, "flights", options)[
        PERIOD_GOLD.name
    ]


def _publish(
    store: Store,
    target_stages: Sequence[Stage],
    source: Stage,
    source_table: str,
    options: Options,
) -> dict[str, DataFrame]:
    threshold = options.delay_threshold_minutes
    requested = (
        store.records(source)
        .filter(options.months())
        .selectExpr(
            *MONTH,
            *source.version,
            f"{threshold:d} AS delay_threshold_minutes",
            "array(run_id) AS input_run_ids",
            f"table_rows['{source_table}'] AS input_rows",
        )
    )
    runs = run_in_parallel(
        store.spark,
        *[
            partial(StageRun, store, stage, requested, options)
            for stage in target_stages
        ],
    )
    if pending_runs := [run for run in runs if run.has_work]:
        flights = read_shared_input(pending_runs, source, source_table)
        grain = shared_grain(name for run in pending_runs for name in run.stage.tables)
        tallies = roll_up(
            with_additive_measures(flights, threshold),
            [*MONTH, *source.version, *grain],
        )
        tallies = tallies.withColumn("delay_threshold_minutes", F.lit(threshold))
        # The size of a month's aggregates is bounded by its route network. Once they are co-located, no monthly
        # summary needs a shuffle. Each task writes one file per period, so keep a period's feeds together.
        has_multiple_feeds = (
            len({feed for run in pending_runs for feed in run.input_extent.feeds}) > 1
        )
        with partitioned(
            tallies, [*PERIOD_SCHEMA, "feed_id"], in_ranges=has_multiple_feeds
        ) as tallies:
            run_in_parallel(
                store.spark,
                *[
                    partial(_build_pending_summaries, run, tallies)
                    for run in pending_runs
                ],
            )
    return {
        run.stage.name: run.commit(
            table_rows=build_count_map(
                {name: f"{name}_rows" for name in run.stage.tables}
            ),
            table_flights=build_count_map(
                {name: f"{name}_flights" for name in run.stage.tables}
            ),
            formulas=_build_formula_map(run.stage),
        )
        for run in runs
    }


def _build_pending_summaries(run: StageRun, tallies: DataFrame) -> None:
    _check_input(run, tallies)
    if run.has_work:
        _write_and_reconcile(
            run, run.join_pending(tallies) if run.problems - {NO_FLIGHTS} else tallies
        )


def _check_input(run: StageRun, tallies: DataFrame) -> None:
    """Validate input row counts and delay thresholds.

    Except in ``PERIOD_GOLD``, a month with no flights is rejected unless its empty summaries replace published ones.
    """
    published = run.store.records(run.stage)
    rules = {"input_count_mismatch": "scheduled_flights = input_rows"}
    if run.stage is not PERIOD_GOLD:
        rules[NO_FLIGHTS] = "input_rows > 0 OR replaces = 1"
    run.check(
        rules,
        summarize(tallies, MONTH, COUNT_MEASURES),
        published.selectExpr(*MONTH, "1 AS replaces"),
    )
    if run.store.recorded_runs(run.stage):
        # Seasons and reports aggregate across months, so all of a feed's months must use the same threshold.
        retained = published.filter("input_rows > 0").join(
            run.pending, list(MONTH), "left_anti"
        )
        mismatched = retained.join(
            run.pending, ["feed_id", "delay_threshold_minutes"], "left_anti"
        )
        affected = run.pending.join(mismatched, "feed_id", "left_semi")
        run.check(
            {"mixed_thresholds": "is_mixed = 0"},
            affected.selectExpr(*MONTH, "1 AS is_mixed"),
        )


def _write_and_reconcile(run: StageRun, tallies: DataFrame) -> None:
    monthly_tables = [
        name for name, table in run.stage.tables.items() if not table.seasonal
    ]
    tables = {
        name: SUMMARIES[name].build(tallies, [*MONTH, *run.stage.version])
        for name in monthly_tables
    }
    expected = {}
    if "season_summary" in run.stage.tables:
        tables["season_summary"], expected["seasons"] = _refresh_seasons(
            run, tables["month_summary"]
        )
    stored = run.write(tables)
    rules = {
        f"unbalanced_{name}": f"{name} = {rule.expected}"
        for name, rule in get_rules_for_tables(stored).items()
    }
    written_months = run.pending
    previous_problems = run.problems
    run.check(
        rules,
        compute_table_totals(
            stored | expected, MONTH, RECONCILIATION_RULES | _SEASON_INPUT_RULES
        ),
    )
    if expected and run.problems != previous_problems:
        _reject_invalid_seasons(run, written_months)


def _reject_invalid_seasons(run: StageRun, written_months: DataFrame) -> None:
    """Reject pending months that share a season with a rejected month.

    A season row aggregates all of its ``written_months``, so rejecting any one of them invalidates it.
    """
    rejected = written_months.join(run.pending, list(MONTH), "left_anti").withColumn(
        "season", season()
    )
    affected = run.pending.withColumn("season", season()).join(
        rejected, list(SEASON_KEY), "left_semi"
    )
    run.check(
        {"season_incomplete": "is_affected = 0"},
        affected.selectExpr(*MONTH, "1 AS is_affected"),
    )


def _refresh_seasons(
    run: StageRun, new_months: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the season row for each pending month, and the season's expected flight count.

    Reuses the stored summaries of the season's other months instead of rescanning their flights.
    """
    pending = run.pending.withColumn("season", season())
    other_records = (
        run.store.records(run.stage)
        .withColumn("season", season())
        .join(pending, list(SEASON_KEY), "left_semi")
        .join(pending, list(MONTH), "left_anti")
    )
    other_months = run.store.snapshot(run.stage, other_records)
    seasons = season_summary(
        to_additive_measures(
            new_months.unionByName(other_months.table("month_summary"))
        ),
        MONTH,
    )
    season_rows = pending.select(*MONTH, *run.stage.version, "season").join(
        seasons, list(SEASON_KEY)
    )

    cols = [*MONTH, "season", "input_rows"]
    season_total = (
        F.sum("input_rows")
        .over(Window.partitionBy(*SEASON_KEY))
        .alias("season_input_rows")
    )
    return season_rows, pending.select(*cols).union(
        other_months.records.select(*cols)
    ).select(*MONTH, season_total)


def _build_formula_map(stage: Stage) -> Column:
    formulas = _RATE_FORMULAS | {
        name: formula
        for name, formula in _SCORE_FORMULAS.items()
        if name in stage.tables
    }
    return F.map_from_arrays(F.lit(list(formulas)), F.lit(list(formulas.values())))
