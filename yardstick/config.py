"""Run settings that the analysis would otherwise hard-code."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class ScoringConfig:
    """Settings of one scoring run.

    ``as_of`` is the reporting date being scored.  Its month is the partial
    month whose year-to-date value is projected, and its fiscal year is the
    year being judged.  Fiscal years end in ``close_month`` and are named for
    the calendar year they end in, so October 2022 falls in FY2023.
    """

    as_of: date = date(2022, 10, 1)
    close_month: int = 6
    # Measurement types whose October share of the year can be learned.
    scalable_types: tuple[str, ...] = ("Number", "Currency", "TimeSpan")
    # Share given to a learned indicator that the analyst's scale list names;
    # None lets the listed value win everywhere.
    replacement_scale: float | None = 0.333
    # Projections outside [outlier_low, outlier_high] times the five-year
    # average are sent to audit.
    outlier_low: float = 0.75
    outlier_high: float = 1.5
    # Code the crosswalk uses for services that map to no budget unit.
    unmapped_marker: str = "#N/A"
    # Whether to project the as-of value with learned shares at all; a
    # closed-year score uses the June total as it stands.
    project: bool = True
    # Table of saved shares (indicator_id, scale) to score with instead of learning
    # them; an indicator that isn't in it has no share.
    saved_scales: str | None = None
    # Stored observation table to score from instead of the raw export.
    stored_observations: str | None = None
    # Date format of the export's value_date text.
    date_format: str = "MM/dd/yyyy"

    @property
    def partial_month(self) -> int:
        return self.as_of.month

    @property
    def current_year(self) -> int:
        """Fiscal year of the as-of date."""
        return self.as_of.year + (1 if self.as_of.month > self.close_month else 0)

    @property
    def as_of_text(self) -> str:
        """The as-of date written as the export writes value_date."""
        return self.as_of.strftime("%m/%d/%Y")

    def history_years(self, span: int) -> list[int]:
        """The ``span`` closed fiscal years before the current one, oldest first."""
        return list(range(self.current_year - span, self.current_year))

    def closed_year(self, fiscal_year: int) -> "ScoringConfig":
        """Settings that score a closed fiscal year from its year-end totals."""
        return replace(self, as_of=date(fiscal_year, self.close_month, 1), project=False)


DEFAULT = ScoringConfig()

# Verdict labels, as the published scorecards spell them.
MET_GOAL = "Met_Goal"
DID_NOT_MEET = "Did_Not_Meet"
IMPROVING = "Improving"
NOT_IMPROVING = "Not_Improving"
