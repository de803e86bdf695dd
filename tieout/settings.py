"""Run configuration for the financial close."""

from dataclasses import dataclass
from datetime import date

from tieout.layouts import NULL_MARKERS

MONTHS = range(1, 13)


@dataclass(frozen=True)
class Settings:
    """Reporting period and options for a close run.

    Attributes:
        year: The reporting year. Used to date the package, since snapshots only have a month number.
        last_month: The last month to close. Every run starts in January.
        zeroed_period: A month whose year-to-date figures are treated as zero, so they roll into the
            next month. Ignored if it falls outside the reporting year; None disables it.
        grain: Whether the reconciliation nets the ledger by posting ``day`` or by ``month``.
        null_marks: Strings to treat as null in input files.
        yearly_numbers: Whether document numbers reset every year instead of continuing across years.
    """

    year: int = 2020
    last_month: int = 12
    zeroed_period: date | None = date(2020, 1, 1)
    grain: str = "day"
    null_marks: tuple[str, ...] = NULL_MARKERS
    yearly_numbers: bool = False

    def __post_init__(self) -> None:
        if self.last_month not in MONTHS:
            raise ValueError(
                f"last_month must be from 1 to 12, not {self.last_month!r}"
            )
        if self.grain not in ("day", "month"):
            raise ValueError(f"grain must be 'day' or 'month', not {self.grain!r}")

    @property
    def months(self) -> list[int]:
        """The months included in the run."""
        return list(range(1, self.last_month + 1))

    @property
    def zeroed_month(self) -> int | None:
        """The month of the reporting year that is treated as zero, if any."""
        if self.zeroed_period is None or self.zeroed_period.year != self.year:
            return None
        return self.zeroed_period.month

    @property
    def comparable_months(self) -> list[int]:
        """The months whose movement covers exactly one month of activity."""
        zeroed = self.zeroed_month
        excluded_months = () if zeroed is None else (zeroed, zeroed + 1)
        return [month for month in self.months if month not in excluded_months]


FULL_YEAR = Settings()
THIRD_QUARTER = Settings(last_month=9)
THROUGH_NOVEMBER = Settings(last_month=11)
