"""Job scope and configuration options."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.operators.measures import (
    DELAY_THRESHOLD_MINUTES,
    require_positive_threshold,
)
from skyledger.plans.stages import Stage
from skyledger.schemas import FLIGHT_FILE_COLUMN_COUNT, FLIGHT_HEADERS

# Feed ID for rows that do not specify one, such as in a single-source store.
DEFAULT_FEED_ID = 0


class Rerun(Enum):
    """How a job handles data that already exists in the store."""

    RESUME = "resume"
    """Skip completed work, and reject a different file for a month or airport list that already has one."""

    SUPERSEDE = "supersede"
    """Like ``RESUME``, but accept a replacement file for completed work. The original version remains readable."""

    REBUILD = "rebuild"
    """Like ``SUPERSEDE``, but rebuild everything in scope, whether complete, corrupt or partially written."""

    @property
    def accepts_other_source(self) -> bool:
        """Whether a different source file may replace the active one."""
        return self is not Rerun.RESUME


@dataclass(frozen=True)
class Options:
    """The scope and settings of a job. An unset year, month or feed matches all values."""

    year: int | None = None
    month: int | None = None
    feed_id: int | None = None
    rerun: Rerun = Rerun.RESUME
    delay_threshold_minutes: int = DELAY_THRESHOLD_MINUTES

    dry_run: bool = False
    """Plan the work without writing anything. Slots that would be built are reported as ``pending``."""

    source_columns: int = FLIGHT_FILE_COLUMN_COUNT
    """Required number of fields in a flight file's header."""

    max_rejected_share: float = 1.0
    """Reject a month if its fraction of rejected rows exceeds this, e.g. because a file is in the wrong directory."""

    airport_feed_id: int = DEFAULT_FEED_ID
    """The feed whose airport list is used to enrich flights."""

    allow_repeated_codes: bool = False
    """Allow duplicate airport codes instead of rejecting the input. A duplicated code matches no flights."""

    tolerated_problems: tuple[str, ...] | None = None
    """If set, a stage that rejects a slot for any other problem commits the rest and raises ``RejectedPartitionsError``."""

    def __post_init__(self) -> None:
        require_positive_threshold(self.delay_threshold_minutes)
        if self.month is not None and not 1 <= self.month <= 12:
            raise ValueError(f"The month must be 1 to 12, not {self.month}")
        if self.source_columns < len(FLIGHT_HEADERS):
            raise ValueError(
                f"The source columns must be at least {len(FLIGHT_HEADERS)}, not {self.source_columns}"
            )
        if not 0 <= self.max_rejected_share <= 1:
            raise ValueError(
                f"The share of rejected rows must be 0 to 1, not {self.max_rejected_share}"
            )

    def feeds(self) -> Column:
        """Return a filter for the feeds in scope."""
        return _build_equality_filter(feed_id=self.feed_id)

    def months(self) -> Column:
        """Return a filter for the feeds and periods in scope."""
        return _build_equality_filter(
            feed_id=self.feed_id, report_year=self.year, report_month=self.month
        )

    def slots(self, stage: Stage) -> Column:
        """Return a filter for a stage's slots in scope. Airport lists have no period, so only the feed applies."""
        return self.months() if stage.partition else self.feeds()


def _build_equality_filter(**values: int | None) -> Column:
    conditions = [
        f"{column} = {value:d}" for column, value in values.items() if value is not None
    ]
    return F.expr(" AND ".join(conditions) or "true")


DEFAULT_OPTIONS = Options()
