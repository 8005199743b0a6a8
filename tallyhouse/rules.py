"""Business rules shared by models, reports and data tests."""

from datetime import date

# Default values for a missing city or county, and for a category without a group or type.
UNASSIGNED = "UNASSIGNED"
OTHER = "OTHER"

# An incremental run processes lines dated up to this many days before the latest stored date.
LOOKBACK_DAYS = 10

# Date range covered by the calendar dimensions and the marts' month grids.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Churn statuses in stage order, with the maximum days of inactivity for each bounded status.
NO_ACTIVITY = "NO_ACTIVITY"
CHURN_BANDS = (("ACTIVE", 30), ("AT_RISK_30_60", 60), ("AT_RISK_60_90", 90))
CHURNED = "CHURNED_90_PLUS"

# Legal entity suffixes that are ignored when matching vendor names.
LEGAL_SUFFIXES = ("LLC", "INC", "INCORPORATED", "CORP", "CORPORATION", "LTD")

# Plausible revenue range for a single line, in dollars. Values outside it are treated as data entry errors.
PLAUSIBLE_REVENUE = (-100_000, 500_000)

# Maximum revenue difference allowed between a mart and the fact table, in dollars.
RECONCILIATION_TOLERANCE = 0.01

# A store is at risk if its lifetime revenue is more than this many dollars below the mean.
RISK_SHORTFALL = 20_000

# Number of counties in the state that the wholesaler serves.
COUNTY_COUNT = 99
