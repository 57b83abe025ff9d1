"""The row-count drift band.

A new snapshot whose count leaves a band around the published count is a failed
load (too few rows) or a double load (too many).  The band is computed in IEEE
doubles and truncated toward zero, so 100 rows at +15% gives an upper bound of
114, not 115.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default band widths in percent, and the count below which the wide band applies.
SMALL_TABLE_PCT = 200.0
DEFAULT_PCT = 15.0
SMALL_TABLE_ROWS = 50


def effective_pct(configured: Column, source_rows: Column, target_rows: Column) -> Column:
    unset = configured.isNull() | (configured == F.lit(0.0))
    small = (source_rows < SMALL_TABLE_ROWS) & (target_rows < SMALL_TABLE_ROWS)
    default = F.when(small, F.lit(SMALL_TABLE_PCT)).otherwise(F.lit(DEFAULT_PCT))
    return F.when(unset, default).otherwise(configured.cast("double"))


def band(pct: Column, target_rows: Column) -> tuple[Column, Column]:
    """(lower, upper) bounds: truncate(target * (1 -/+ pct * 0.01)) in doubles."""
    step = pct * F.lit(0.01)
    target = target_rows.cast("double")
    lower = (target * (F.lit(1.0) - step)).cast("long")
    upper = (target * (F.lit(1.0) + step)).cast("long")
    return lower, upper


def drift_result(source_rows: Column, lower: Column, upper: Column) -> Column:
    return (
        F.when(source_rows < lower, F.lit("TOO_FEW"))
        .when(source_rows > upper, F.lit("TOO_MANY"))
        .otherwise(F.lit("PASS"))
    )
