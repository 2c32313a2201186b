"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
# Sides joined this way are narrow key tables (a hash or a few ids and a
# flag), well under 100 bytes a row.
BROADCAST_ROWS = 1_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows: int | None = None) -> DataFrame:
    """Join, broadcasting ``small`` only when its row count is known to be bounded.

    ``small_rows`` is counted when not given (``small`` should then be cheap
    to count, e.g. checkpointed).  Beyond the bound both sides shuffle and
    AQE may still choose a broadcast at run time.
    """
    n = small.count() if small_rows is None else small_rows
    if n <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)
