"""Job parameters.

The constants below are business definitions the reports are built around: the
campaign known to attract poorly fitting merchants, the release behind the August
2025 OCR ticket spike, the focus processor and industry, and the windows the two
business assertions compare.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _run_date() -> dt.datetime:
    """Midnight UTC of the current day: a nightly build is as of its run date."""
    now = dt.datetime.now(dt.timezone.utc)
    return dt.datetime(now.year, now.month, now.day)


@dataclass(frozen=True)
class Params:
    """Frozen parameter set shared by every job.

    ``as_of`` is the clock used for tenure and cohort maturity: by default the run
    date at 00:00 UTC, read once per build so that every table sees the same
    instant; tests pin it.  It is a naive datetime in UTC.
    """

    as_of: dt.datetime = field(default_factory=_run_date)
    # Signup campaign known to bring in merchants that churn early.
    bad_fit_campaign_id: int = 310000017
    # Product release linked to the August 2025 OCR upload ticket spike.
    spike_release_id: int = 520000018
    # Ticket-level spike flag: created_at within these instants (inclusive), on this feature.
    spike_ticket_start: dt.datetime = dt.datetime(2025, 8, 15, 0, 0, 0)
    spike_ticket_end: dt.datetime = dt.datetime(2025, 8, 25, 0, 0, 0)
    spike_feature: str = "ocr_upload"
    # Week-level spike flag: ticket_week within these dates (inclusive).
    spike_week_start: dt.date = dt.date(2025, 8, 11)
    spike_week_end: dt.date = dt.date(2025, 8, 25)
    # Sanctions list version known to produce false positives.
    problem_list_version: str = "v2026.03"
    focus_processor: str = "Helios Acquiring"
    focus_industry: str = "Subscription Box / DTC Recurring"
    churn_window_days: int = 90
    cohort_maturity_days: int = 30
    high_churn_risk: float = 0.70
    # Business assertion on campaign churn.
    churn_multiple: float = 1.5
    min_cohort_size: int = 20
    # Business assertion on the chargeback ramp (inclusive month ranges).
    ramp_early: tuple[dt.date, dt.date] = (dt.date(2025, 1, 1), dt.date(2025, 6, 1))
    ramp_late: tuple[dt.date, dt.date] = (dt.date(2026, 1, 1), dt.date(2026, 6, 1))
    # Date spine bounds (end excluded).
    spine_start: dt.date = dt.date(2020, 1, 1)
    spine_end: dt.date = dt.date(2035, 1, 1)

    def with_as_of(self, as_of: dt.datetime) -> "Params":
        return replace(self, as_of=as_of)
