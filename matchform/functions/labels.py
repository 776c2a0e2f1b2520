"""Labels against the point spread.

``spread`` is the home closing line, i.e. the predicted away margin: -6 means the home club is
favoured by six. The home club covers when the away margin ends below the spread.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def residual(away_margin: Column, spread: Column) -> Column:
    """Away margin minus spread; negative means the home club covered."""
    return away_margin - spread


def home_cover(away_margin: Column, spread: Column, push_covers: bool = False) -> Column:
    """Home cover label; a push counts as a cover only when ``push_covers``."""
    return away_margin <= spread if push_covers else away_margin < spread


def favorite_cover(away_margin: Column, spread: Column) -> Column:
    """1 when margin and spread share a sign and the margin is larger in size, else 0.

    A zero spread has no favourite and gives 0; a missing spread gives null.
    """
    same_sign = F.signum(away_margin) == F.signum(spread)
    bigger = F.abs(away_margin) > F.abs(spread)
    return (
        F.when(spread.isNull() | away_margin.isNull(), F.lit(None).cast("int"))
        .when((spread != 0) & same_sign & bigger, F.lit(1))
        .otherwise(F.lit(0))
    )
