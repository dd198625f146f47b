"""Order lifecycle: the rank that breaks ties between snapshots of one order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle rank of each normalised order status; a later stage has a higher rank.
STATUS_RANK = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 3,
    "shipped": 4,
    "delivered": 5,
    "canceled": 6,
    "unavailable": 6,
}

# Statuses whose lines were never sold.
UNSOLD_STATUSES = ("canceled", "unavailable")


def status_rank(status: Column) -> Column:
    """Rank of a normalised status; an unknown status ranks 0."""
    expr = None
    for name, rank in STATUS_RANK.items():
        expr = (F.when(status == name, F.lit(rank)) if expr is None
                else expr.when(status == name, F.lit(rank)))
    return expr.otherwise(F.lit(0))
