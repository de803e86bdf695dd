"""Exceptions that fail a job to prevent it from publishing incorrect figures."""

from collections.abc import Mapping, Sequence


class CloseError(Exception):
    """Base class for input data errors raised by this library."""


class MissingColumnsError(CloseError):
    """An input is missing required columns."""


class MissingMonthsError(CloseError):
    """An input has no rows for a month required by the run."""

    def __init__(self, missing: Mapping[str, Sequence[int]]):
        self.missing = dict(missing)
        messages = (
            f"no {kind} rows for month {', '.join(map(str, months))}"
            for kind, months in missing.items()
        )
        super().__init__("; ".join(messages))


class OutOfBalanceError(CloseError):
    """Ledger lines plus difference rows do not reconcile to the package."""
