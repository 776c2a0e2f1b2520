"""Column vocabularies shared by every stage."""

# The fourteen box-score counts, in box-score order.
STATS = ["fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "trb", "ast", "stl", "blk", "tov", "pf", "pts"]
OPP_STATS = [f"opp_{s}" for s in STATS]

# Box-score cell positions of the sixteen values read from a player row (0 is minutes,
# 19 is plus/minus); percentage cells 3, 6 and 9 and defensive rebounds (11) are skipped.
BOX_CELL_POSITIONS = {
    "minutes": 0, "fg": 1, "fga": 2, "fg3": 4, "fg3a": 5, "ft": 7, "fta": 8, "orb": 10,
    "trb": 12, "ast": 13, "stl": 14, "blk": 15, "tov": 16, "pf": 17, "pts": 18, "plus_minus": 19,
}

PLAYER_GAME_COLUMNS = [
    "season", "game_date", "game_id", "team", "opponent", "name", "started", "is_home", "win",
    "team_score", "opp_score", "seconds_played", "plus_minus", *STATS,
]

TEAM_GAME_COLUMNS = [
    "season", "game_date", "game_id", "team", "opponent", "is_home", "win", *STATS, *OPP_STATS,
]

# Season-to-date means: both sides' counts, defensive rebounds, the win flag and total points.
FORM_SOURCES = [*STATS, *OPP_STATS, "drb", "opp_drb", "win", "total_pts"]

# Per-side model features, in model-table order.
SIDE_FEATURES = [
    "avg_fg3", "fg3_pct", "avg_fg3a", "drb_pct", "efg_pct", "ft_factor", "orb_pct", "avg_pts", "tov_pct",
    "avg_opp_fg3", "opp_fg3_pct", "avg_opp_fg3a", "opp_drb_pct", "opp_efg_pct", "opp_ft_factor",
    "opp_orb_pct", "avg_opp_pts", "opp_tov_pct", "avg_win", "rest_days", "played_road_last_night",
    "moved_overnight",
]
BASE_SIDE_FEATURES = SIDE_FEATURES[:9]

EXTENDED_FEATURES = (
    [f"{c}_home" for c in SIDE_FEATURES] + [f"{c}_away" for c in SIDE_FEATURES]
    + ["distance_from_last_game_home"]
)
BASE_FEATURES = [c for c in EXTENDED_FEATURES if c.rsplit("_", 1)[0] in BASE_SIDE_FEATURES]

# Betting-line columns carried onto each matchup.
LINE_COLUMNS = [
    "spread_open", "spread", "home_juice", "away_juice", "total_open", "total_close",
    "over_juice", "under_juice", "home_ml_open", "home_ml", "away_ml_open", "away_ml",
]

FEATURE_SETS = {"base": BASE_FEATURES, "extended": EXTENDED_FEATURES}
