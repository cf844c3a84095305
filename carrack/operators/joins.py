"""Joins against dimension-sized tables.

A side is broadcast only after its row count has been measured and found
under a bound; beyond the bound the join is left to a shuffle join, which
adaptive execution splits when one key is hot.  Dimension tables here (product
names, monthly rates and prices, country indicators) have sizes fixed by the
calendar and the partner list, not by the volume of trade lines, but the
check keeps that assumption honest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.session import shared_dir

# Rows of a side that may be shipped to every executor.  At a few hundred
# bytes a row this stays well under the default broadcast size limits.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` materialised, with a broadcast hint when it holds at most
    ``max_rows`` rows.

    The side is checkpointed to the shared folder first, so measuring it and
    joining it compute it once, and the join reads the saved rows instead of
    re-running the side's plan.  Nothing but one number reaches the driver.
    """
    shared_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    if saved.count() <= max_rows:
        return F.broadcast(saved)
    return saved


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return big.join(small_side(small, max_rows), on=on, how=how)
