"""Classification of sales lines and stores."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.rules import CHURN_BANDS, CHURNED, NO_ACTIVITY


def is_return(revenue: ColumnOrName) -> Column:
    """Flag lines with zero or negative revenue as returns. Null revenue counts as a sale."""
    return coalesce(as_column(revenue) <= 0, lit(False))


def transaction_type(revenue: ColumnOrName) -> Column:
    """Classify a line as RETURN or SALE based on its revenue."""
    return when(is_return(revenue), "RETURN").otherwise("SALE")


def _classify_by_inactivity(inactivity_days: ColumnOrName, labels: list) -> Column:
    days = as_column(inactivity_days)
    case_expr = when(days.isNull(), labels[0])
    for (_, max_days), label in zip(CHURN_BANDS, labels[1:]):
        case_expr = case_expr.when(days <= max_days, label)
    return case_expr.otherwise(labels[-1])


def churn_status(inactivity_days: ColumnOrName) -> Column:
    """Map days of inactivity to a churn status, or NO_ACTIVITY for a store with no purchases."""
    return _classify_by_inactivity(
        inactivity_days, [NO_ACTIVITY, *(status for status, _ in CHURN_BANDS), CHURNED]
    )


def churn_stage(inactivity_days: ColumnOrName) -> Column:
    """Return the churn status as a sortable ordinal, from 0 (no activity) to 4 (churned)."""
    return _classify_by_inactivity(inactivity_days, list(range(len(CHURN_BANDS) + 2)))
