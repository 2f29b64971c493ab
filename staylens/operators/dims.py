"""Size-checked broadcast of dimension tables.

A dimension (room-type dictionary, budget, rate calendar) is shipped to every executor only
after its row count has been measured below a limit; a dimension that has grown past it is
joined with an ordinary shuffled join instead.  The count is a tiny job over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``dim`` only when it has at most ``max_rows`` rows (default
    ``DIMENSION_BROADCAST_MAX_ROWS``); otherwise leave the join to a shuffled strategy."""
    limit = DIMENSION_BROADCAST_MAX_ROWS if max_rows is None else max_rows
    n = dim.limit(limit + 1).count()
    return F.broadcast(dim) if n <= limit else dim
