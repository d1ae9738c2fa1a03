"""Default cutoff dates that the named queries use to split the transaction history."""

from datetime import date

# Backtests train on transactions before this date and evaluate on the rest.
TEST_FROM = date(2025, 4, 7)

# Transactions before this date form the drift baseline.
BASELINE_UNTIL = date(2025, 3, 31)

# The walk-forward backtest retrains at the start of each of these Mondays.
WEEKLY_CUTOFFS = (
    date(2025, 3, 17),
    date(2025, 3, 24),
    date(2025, 3, 31),
    date(2025, 4, 7),
)
