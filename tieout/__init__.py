"""Monthly group financial close on Spark: reporting package and ledger processing and reconciliation."""

from tieout.errors import (
    CloseError,
    MissingColumnsError,
    MissingMonthsError,
    OutOfBalanceError,
)
from tieout.plans.books import Books
from tieout.plans.close import Mode, run_close
from tieout.plans.deliveries import Deliveries
from tieout.settings import Settings

__all__ = [
    "Books",
    "CloseError",
    "Deliveries",
    "MissingColumnsError",
    "MissingMonthsError",
    "Mode",
    "OutOfBalanceError",
    "Settings",
    "run_close",
]
