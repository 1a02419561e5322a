"""Time-based split of months into training and holdout sets."""

from pyspark.sql import Column

from skyledger.functions.calendar import in_periods


def split_periods(
    periods: list[list[int]], held_out_months: int
) -> tuple[Column, Column]:
    """Return the training and holdout filter conditions, holding out the latest ``held_out_months`` periods."""
    if held_out_months < 1:
        raise ValueError(f"At least one month must be held out, not {held_out_months}")
    periods = sorted(periods)
    return in_periods(periods[:-held_out_months]), in_periods(
        periods[-held_out_months:]
    )
