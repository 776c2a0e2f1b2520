"""Cleaning the archived player-line export into typed player-game rows.

The export repeats lines, loads some weeks late, spells a few games' ids with the clubs
mirrored, and writes every value as text. A game is identified by its date and the set of its
two clubs; all lines of that game take the id spelled on the game's first-loaded line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PLAYER_GAME_COLUMNS, STATS
from ..functions import text
from .partitions import by_key

# Header and footer rows that are not players.
MARKER_ROWS = ["Reserves", "Team Totals"]

GAME_KEY = ["gk_day", "gk_lo", "gk_hi"]
# Stands for a missing date or club in a game key; no text of the export is a single null character.
NO_KEY = "\0"


def with_game_key(lines: DataFrame) -> DataFrame:
    """Adds the game identity: date text and the two club names in binary order."""
    return lines.withColumns({
        "gk_day": F.col("game_date"),
        "gk_lo": F.least("team", "opponent"),
        "gk_hi": F.greatest("team", "opponent"),
    })


# Typed columns a resolved line keeps beside its keys; the game's id, and with it the home flag, come last.
LINE_PAYLOAD = [c for c in PLAYER_GAME_COLUMNS if c not in ("game_id", "team", "is_home")]


def resolve_repeats(rows: DataFrame, payload: list[str], partitions: int | None = None) -> DataFrame:
    """One row per (game, club, player name): the highest-``seq`` line, with its game's first id.

    ``rows`` holds the game key, ``team``, ``name_key``, ``seq``, ``id_seq``, ``id_spelling`` and
    the ``payload`` columns. The result keeps the latest line's ``seq`` and payload, and replaces
    ``id_spelling``/``id_seq`` by the game's lowest-``id_seq`` spelling.

    Rows are shuffled once, by game: the choice of the latest line and of the game's id both work
    within a game. Lines of one game travel side by side, so the clubs, dates and ids they share
    compress to little. ``partitions`` is the number of parts to shuffle into (default: the session's).
    """
    return resolve_in_place(by_key(rows, GAME_KEY, partitions), payload, GAME_KEY)


def resolve_in_place(rows: DataFrame, payload: list[str], game_key: list[str]) -> DataFrame:
    """``resolve_repeats`` for rows that already lie together by game; ``game_key`` may tell more apart than games."""
    line_key = [*game_key, "team", "name_key"]
    per_line = rows.groupBy(*line_key).agg(
        F.max_by(F.struct("seq", *payload), "seq").alias("_latest"),
        F.min_by("id_spelling", "id_seq").alias("_first_id"),
        F.min("id_seq").alias("_first_seq"),
    )
    game = Window.partitionBy(*game_key)
    return per_line.select(
        *line_key, "_latest.*",
        F.min_by("_first_id", "_first_seq").over(game).alias("id_spelling"),
        F.min("_first_seq").over(game).alias("id_seq"),
    )


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Typed lines with their game key and name key; each line's own id spelling and ``seq`` as id fields.

    Values are typed before any shuffle, since numbers take much less room than their text. A missing part of the
    game key becomes ``NO_KEY``, so that games can be joined by it.
    """
    exprs = _typed_exprs()
    return with_game_key(lines).select(
        *[F.coalesce(k, F.lit(NO_KEY)).alias(k) for k in GAME_KEY], text.name_key(F.col("name")).alias("name_key"), "seq", "loaded_at",
        F.col("seq").alias("id_seq"), F.col("game_id").alias("id_spelling"),
        *[exprs[c].alias(c) for c in PLAYER_GAME_COLUMNS if c != "is_home"],
    )


def canonicalize(lines: DataFrame) -> DataFrame:
    """Adds ``canonical_id`` (the id spelling on the game's lowest-``seq`` line) and ``name_key``.

    The first spelling per game is an aggregation (combined map-side) joined back on the game
    key, null-safe so lines with a missing date or club keep their own group. A game holding a
    large share of the lines is a skewed join partition that adaptive execution splits.
    """
    keyed = with_game_key(lines)
    firsts = keyed.groupBy(*GAME_KEY).agg(F.min_by("game_id", "seq").alias("canonical_id"))
    firsts = firsts.select(*[F.col(k).alias(f"_f_{k}") for k in GAME_KEY], "canonical_id")
    cond = [keyed[k].eqNullSafe(firsts[f"_f_{k}"]) for k in GAME_KEY]
    return keyed.join(firsts, cond).drop(*[f"_f_{k}" for k in GAME_KEY]).withColumn(
        "name_key", text.name_key(F.col("name"))
    )


def _typed_exprs() -> dict:
    d = text.parse_mdy(F.col("game_date"))
    gid = F.col("game_id")
    return {
        "season": text.season_of(d),
        "game_date": d,
        "game_id": gid,
        "team": F.col("team"),
        "opponent": F.col("opponent"),
        "name": F.trim("name"),
        "started": F.col("started"),
        "is_home": F.col("team") == text.game_id_part(gid, 2),
        "win": F.when(F.col("outcome") == "winner", True).when(F.col("outcome") == "loser", False),
        "team_score": text.to_int(F.col("team_score")),
        "opp_score": text.to_int(F.col("opp_score")),
        "seconds_played": text.seconds_played(F.col("minutes")),
        "plus_minus": text.to_int(F.col("plus_minus")),
        **{s: text.to_int(F.col(s)) for s in STATS},
    }


def player_rows(resolved: DataFrame, keep: list[str], columns: list[str] = PLAYER_GAME_COLUMNS) -> DataFrame:
    """Resolved lines as player-game rows under their game's id, after the columns to ``keep``."""
    game = {"game_id": F.col("id_spelling"), "is_home": F.col("team") == text.game_id_part(F.col("id_spelling"), 2)}
    return resolved.select(*keep, *[game.get(c, F.col(c)).alias(c) for c in columns])


def drop_markers(lines: DataFrame) -> DataFrame:
    """Drops header and footer rows (trimmed name ``Reserves`` or ``Team Totals``)."""
    return lines.filter(~F.trim("name").isin(*MARKER_ROWS))


def archive_player_games(player_lines: DataFrame, keep_keys: bool = False, partitions: int | None = None, columns: list[str] = PLAYER_GAME_COLUMNS) -> DataFrame:
    """Archived lines to player-game rows: markers dropped, ids canonical, repeats resolved.

    With ``keep_keys`` the game key stays on the rows, which lie together by it. Only ``columns`` are moved and returned.
    """
    resolved = resolve_repeats(keyed_lines(drop_markers(player_lines)), [c for c in LINE_PAYLOAD if c in columns], partitions)
    return player_rows(resolved, GAME_KEY if keep_keys else [], columns)


def games_among(player_lines: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Game keys of the games that some line spells with one of ``game_ids``."""
    spelled = keyed_lines(drop_markers(player_lines)).select(*GAME_KEY, F.col("id_spelling").alias("game_id")).distinct()
    return spelled.join(game_ids.select("game_id").distinct(), "game_id", "left_semi").select(*GAME_KEY).distinct()


def archived_seasons(player_lines: DataFrame) -> DataFrame:
    """The seasons of ``archive_player_games``. All lines of a game share its date text, so none need to be resolved."""
    return drop_markers(player_lines).select(text.season_of(text.parse_mdy(F.col("game_date"))).alias("season")).distinct()


def canonical_game_ids(player_lines: DataFrame) -> DataFrame:
    """Every raw id spelling mapped to its game's canonical id and home club.

    Spellings with the same date part and the same set of club names belong to one game. The
    lines are first reduced to one row per spelling (with its lowest ``seq``), so the game-level
    step works on a handful of rows per game.
    """
    spellings = player_lines.groupBy("game_id").agg(F.min("seq").alias("first_seq"))
    a, b = text.game_id_part(F.col("game_id"), 2), text.game_id_part(F.col("game_id"), 3)
    game = Window.partitionBy("_day", "_lo", "_hi")
    return (
        spellings.withColumns({
            "_day": text.game_id_part(F.col("game_id"), 1), "_lo": F.least(a, b), "_hi": F.greatest(a, b),
        })
        .withColumn("canonical", F.min_by("game_id", "first_seq").over(game))
        .select(
            F.col("game_id").alias("raw_id"),
            F.col("canonical").alias("game_id"),
            text.game_id_part(F.col("canonical"), 2).alias("home_team"),
            (F.col("game_id") != F.col("canonical")).alias("mirrored"),
        )
    )


def duplicate_line_report(player_lines: DataFrame) -> DataFrame:
    """Lines occurring more than once under one game, club and player name."""
    compared = [c for c in player_lines.columns if c not in ("seq", "loaded_at", "name")]
    rows = canonicalize(player_lines).withColumn("_body", F.struct(F.trim("name").alias("name"), *compared))
    return (
        rows.groupBy(F.col("canonical_id").alias("game_id"), "team", "name_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            (F.count_distinct("_body") == 1).alias("identical"),
        )
        .filter("copies > 1")
    )


STRICT_COLUMNS = ["team_score", "opp_score", *STATS, "plus_minus"]


def strict_cast_rejects(player_lines: DataFrame) -> DataFrame:
    """Cells a strict integer cast refuses (blank cells pass), one row per rejected cell."""
    cells = (
        player_lines.filter(F.trim("name") != "Reserves")
        .select("seq", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in STRICT_COLUMNS
        ])).alias("cell"))
        .select("seq", "cell.column", "cell.value")
    )
    return cells.filter(text.strict_int_reject(F.col("value")))


def late_lines(player_lines: DataFrame, teams: DataFrame, days: int = 14) -> DataFrame:
    """Lines loaded more than ``days`` after midnight of their game date, per league and season."""
    d = text.parse_mdy(F.col("game_date"))
    delay_s = F.unix_timestamp(F.col("loaded_at").cast("timestamp")) - F.unix_timestamp(d.cast("timestamp"))
    lines = canonicalize(player_lines).withColumns({"_d": d, "_delay": delay_s})
    late = lines.filter(F.col("_delay") > days * 86400)
    clubs = teams.select("team", "league")
    return (
        late.join(clubs, "team")
        .groupBy("league", text.season_of(F.col("_d")).alias("season"))
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            F.count_distinct("canonical_id").alias("games_affected"),
            F.floor(F.max("_delay") / 86400).cast("int").alias("max_delay_days"),
        )
    )


def approx_distinct_players(player_lines: DataFrame, teams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per league and season (HyperLogLog++, relative error ``rsd``)."""
    key = text.name_key(F.col("name"))
    lines = player_lines.filter(~key.isin("team", "reserves")).select(
        "team", key.alias("name_key"), text.season_of(text.parse_mdy(F.col("game_date"))).alias("season"),
    )
    return (
        lines.join(teams.select("team", "league"), "team")
        .groupBy("league", "season")
        .agg(F.approx_count_distinct("name_key", rsd).alias("players"))
    )
