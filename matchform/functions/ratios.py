"""Efficiency ratios computed from season-to-date means (ratios of means, not means of ratios)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(prefix: str, name: str) -> Column:
    return F.col(f"{prefix}{name}")


def efg_pct(p: str = "avg_") -> Column:
    """Effective field-goal share: (fg + 0.5 * fg3) / fga."""
    return F.try_divide(_c(p, "fg") + 0.5 * _c(p, "fg3"), _c(p, "fga"))


def tov_pct(p: str = "avg_") -> Column:
    """Turnovers per play: tov / (fga + 0.44 * fta + tov)."""
    return F.try_divide(_c(p, "tov"), _c(p, "fga") + 0.44 * _c(p, "fta") + _c(p, "tov"))


def ft_factor(p: str = "avg_") -> Column:
    """Free throws made per field-goal attempt."""
    return F.try_divide(_c(p, "ft"), _c(p, "fga"))


def fg3_pct(p: str = "avg_") -> Column:
    """Three-point make share."""
    return F.try_divide(_c(p, "fg3"), _c(p, "fg3a"))


def ratio_columns() -> dict[str, Column]:
    """The six ratios for a club and, with ``opp_``, for its opponents."""
    own, opp = "avg_", "avg_opp_"
    return {
        "efg_pct": efg_pct(own),
        "tov_pct": tov_pct(own),
        "orb_pct": F.try_divide(F.col("avg_orb"), F.col("avg_orb") + F.col("avg_opp_drb")),
        "drb_pct": F.try_divide(F.col("avg_drb"), F.col("avg_opp_orb") + F.col("avg_drb")),
        "ft_factor": ft_factor(own),
        "fg3_pct": fg3_pct(own),
        "opp_efg_pct": efg_pct(opp),
        "opp_tov_pct": tov_pct(opp),
        "opp_orb_pct": F.try_divide(F.col("avg_opp_orb"), F.col("avg_opp_orb") + F.col("avg_drb")),
        "opp_drb_pct": F.try_divide(F.col("avg_opp_drb"), F.col("avg_orb") + F.col("avg_opp_drb")),
        "opp_ft_factor": ft_factor(opp),
        "opp_fg3_pct": fg3_pct(opp),
    }
