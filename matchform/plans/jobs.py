"""Published queries: each takes a session and the folder of landed tables, returns a DataFrame.

Every job reads the landed tables (or stages Spark derives from them) in full, so its work
grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive, crawl, forecast, known, market, matchups, players, ratings, reports, teams, upcoming
from ..sources import odds as odds_src
from ..sources import pages
from .chain import Chain

# ---- player and club tables -------------------------------------------------------------


def archive_player_games(spark: SparkSession, base: str) -> DataFrame:
    """Archived player lines cleaned and typed into player-game rows."""
    return Chain(spark, base).archived


def scoreboard_games(spark: SparkSession, base: str) -> DataFrame:
    """Stored scoreboard pages to one row per game."""
    return Chain(spark, base).scoreboard


def boxscore_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stored box-score pages to one row per player line."""
    return Chain(spark, base).box_lines


def crawled_player_games(spark: SparkSession, base: str) -> DataFrame:
    """Box-score lines joined to their scoreboard game as player-game rows."""
    return Chain(spark, base).crawled


def player_games(spark: SparkSession, base: str) -> DataFrame:
    """Archived and crawled player-game rows combined; the crawled row wins a shared key."""
    return Chain(spark, base).player_games


def team_games(spark: SparkSession, base: str) -> DataFrame:
    """Player-game rows summed per game and club, with the opponent's sums."""
    return Chain(spark, base).team_games


def game_totals(spark: SparkSession, base: str) -> DataFrame:
    """Both clubs' sums per game with the home margin."""
    return teams.game_totals(Chain(spark, base).team_games)


def distances(spark: SparkSession, base: str) -> DataFrame:
    """One routing distance in kilometres per unordered city pair."""
    return Chain(spark, base).distances


def odds_games(spark: SparkSession, base: str) -> DataFrame:
    """Typed betting-line rows with resolved clubs and game ids."""
    return Chain(spark, base).odds


def team_context(spark: SparkSession, base: str) -> DataFrame:
    """Club games with schedule, rest, travel, zone and venue features."""
    return Chain(spark, base).team_context


def team_form(spark: SparkSession, base: str) -> DataFrame:
    """Club games with season-to-date means of earlier games and efficiency ratios (games 1-81)."""
    return Chain(spark, base).team_form()


def form_as_known(spark: SparkSession, base: str) -> DataFrame:
    """Each club's form as it stood on the morning of every game, from what had arrived by then."""
    c = Chain(spark, base)
    i = c.inputs
    return known.form_as_known(c.team_games, known.known_team_games(i.player_lines, i.scoreboard_pages, i.boxscore_pages, c.player_parts))


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Matchups with a betting row where both clubs are past their twentieth game."""
    return matchups.published_feature_matrix(Chain(spark, base).feature_matrix())


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """Labelled model input: one row per non-push game with a line and 45 features."""
    return Chain(spark, base).model_table()


def csv_stage_chain(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The model table, by way of four stages that hand over headed CSV files per season under ``out``."""
    from ..session import new_run_dir
    from .rebuild import csv_stages

    return csv_stages(Chain(spark, base), out or new_run_dir(spark, "csv-stages"))


# ---- archive quality --------------------------------------------------------------------


def canonical_game_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every raw game-id spelling with its canonical id and home club."""
    return archive.canonical_game_ids(Chain(spark, base).inputs.player_lines)


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Archived lines repeated under one game, club and player."""
    return archive.duplicate_line_report(Chain(spark, base).inputs.player_lines)


def strict_cast_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Archived cells that a strict integer cast refuses."""
    return archive.strict_cast_rejects(Chain(spark, base).inputs.player_lines)


def late_lines(spark: SparkSession, base: str, days: int = 14) -> DataFrame:
    """Archived lines loaded more than ``days`` after their game, per league and season."""
    c = Chain(spark, base)
    return archive.late_lines(c.inputs.player_lines, c.inputs.teams, days)


def approx_distinct_players(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct players per league and season."""
    c = Chain(spark, base)
    return archive.approx_distinct_players(c.inputs.player_lines, c.inputs.teams)


# ---- crawl quality ----------------------------------------------------------------------


def page_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Box-score pages and rows that cannot be read, with the reason."""
    return pages.page_quarantine(Chain(spark, base).inputs.boxscore_pages)


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Scoreboard games without a usable box score, and box scores nothing links."""
    c = Chain(spark, base)
    return crawl.crawl_coverage(c.scoreboard, c.inputs.boxscore_pages)


# ---- betting export ---------------------------------------------------------------------


def odds_name_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Every club spelling of the betting export resolved to a club, or not."""
    c = Chain(spark, base)
    return odds_src.odds_name_resolution(c.inputs.odds_lines, c.inputs.name_aliases, c.inputs.teams)


def odds_repeat_flag(spark: SparkSession, base: str) -> DataFrame:
    """Each betting row marked first (0) or repeat (1) within its game."""
    from pyspark.sql import Window

    odds = Chain(spark, base).odds.filter(F.col("game_id").isNotNull())
    w = Window.partitionBy("game_id").orderBy("row_no")
    return odds.select("row_no", "game_id", (F.row_number().over(w) > 1).cast("int").alias("repeat"))


def unmatched_odds(spark: SparkSession, base: str) -> DataFrame:
    """Betting rows without a club game, and club games without a betting row."""
    c = Chain(spark, base)
    return reports.unmatched_odds(c.odds, c.team_games)


def odds_history_residual(spark: SparkSession, base: str, skip: int = 4) -> DataFrame:
    """Long-run spread residual over the whole export after its first rows."""
    return market.odds_history_residual(Chain(spark, base).odds, skip)


def approx_residual_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate residual percentiles over the whole export."""
    return market.approx_residual_quantiles(Chain(spark, base).odds)


def strategy_returns(spark: SparkSession, base: str) -> DataFrame:
    """Profit of simple betting rules at the recorded prices, per season and overall."""
    return market.strategy_returns(Chain(spark, base).feature_matrix())


def margin_forecast(spark: SparkSession, base: str, penalty: float = 1.0) -> DataFrame:
    """Own forecast of every game's margin from earlier games, beside the bookmaker's line."""
    c = Chain(spark, base)
    games = matchups.feature_matrix(matchups.matchups(c.team_form(), forecast.first_lines(c.odds)))
    return forecast.margin_forecast(games, penalty)


def upcoming_features(spark: SparkSession, base: str) -> DataFrame:
    """Model features of games with a betting line that the archive has no box score for yet."""
    c = Chain(spark, base)
    return upcoming.upcoming_features(teams.team_games(c.archived), c.odds)


def score_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Club games whose player points, recorded score and betting-export score disagree."""
    c = Chain(spark, base)
    return players.score_reconciliation(c.checked_team_games, c.odds)


# ---- season reports ---------------------------------------------------------------------


def player_season_totals(spark: SparkSession, base: str) -> DataFrame:
    """Season table of every player per club."""
    return players.player_season_totals(Chain(spark, base).player_games)


def season_standings(spark: SparkSession, base: str) -> DataFrame:
    c = Chain(spark, base)
    return reports.season_standings(c.team_games, c.inputs.teams)


def adjusted_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Clubs rated per season by scoring margin, adjusted for the strength of their opponents."""
    return ratings.adjusted_ratings(Chain(spark, base).team_games)


def player_ratings(spark: SparkSession, base: str, penalty: float = 10.0) -> DataFrame:
    """Players rated per season by their effect on the score, adjusted for team-mates and opponents."""
    from ..session import materialize

    lines = materialize(Chain(spark, base).player_games)
    return ratings.player_ratings(teams.team_games(lines), lines, penalty)


def absent_players(spark: SparkSession, base: str) -> DataFrame:
    """How much of each club's form so far came from players who miss the game."""
    return players.absent_players(Chain(spark, base).player_games)


def season_overview(spark: SparkSession, base: str) -> DataFrame:
    c = Chain(spark, base)
    return reports.season_overview(c.team_games, c.inputs.teams, c.odds)


def travel_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.travel_totals(Chain(spark, base).team_context)


def rest_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.rest_profile(Chain(spark, base).team_context)


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_keys(Chain(spark, base).team_context)


def missing_distance_pairs(spark: SparkSession, base: str) -> DataFrame:
    c = Chain(spark, base)
    return reports.missing_distance_pairs(c.team_context, c.distances)


# ---- market statistics ------------------------------------------------------------------


def residual_summary(spark: SparkSession, base: str) -> DataFrame:
    return market.residual_summary(Chain(spark, base).feature_matrix())


def residual_histogram(spark: SparkSession, base: str, bins: int = 35) -> DataFrame:
    return market.residual_histogram(Chain(spark, base).feature_matrix(), bins)


def home_cover_rate(spark: SparkSession, base: str) -> DataFrame:
    return market.home_cover_rate(Chain(spark, base).model_table())


def edge_cover_rates(spark: SparkSession, base: str) -> DataFrame:
    return market.edge_cover_rates(Chain(spark, base).model_table())


def favorite_cover_rate(spark: SparkSession, base: str) -> DataFrame:
    return market.favorite_cover_rate(Chain(spark, base).model_table())


def game_labels(spark: SparkSession, base: str) -> DataFrame:
    return matchups.game_labels(Chain(spark, base).feature_matrix())


def home_cover_by_club(spark: SparkSession, base: str) -> DataFrame:
    return market.home_cover_by_club(Chain(spark, base).labelled())


def situational_cover_rates(spark: SparkSession, base: str) -> DataFrame:
    return market.situational_cover_rates(Chain(spark, base).labelled())


def form_leak_check(spark: SparkSession, base: str) -> DataFrame:
    """The eFG%-edge cover rate with earlier-games form and with same-game-inclusive form."""
    c = Chain(spark, base)
    return market.leak_rate(c.model_table(False), "earlier").unionByName(
        market.leak_rate(c.model_table(True), "inclusive")
    )


# ---- model input and classifiers --------------------------------------------------------


def model_rows(spark: SparkSession, base: str, feature_set: str = "base") -> DataFrame:
    """Scaled features with folds, written once to the checkpoint folder for repeated fitting."""
    from ..ml import prepare
    from ..session import materialize

    model = materialize(Chain(spark, base).model_table())
    scaled = prepare.standardize(prepare.assemble_features(model, feature_set))
    return materialize(prepare.stratified_folds(scaled))


def search_rows(model: DataFrame, feature_set: str = "base") -> DataFrame:
    """Raw features with folds, written once; searches fit scaling inside each fold. The order is fixed, so seeds hold."""
    from ..ml import prepare
    from ..session import materialize

    rows = prepare.stratified_folds(prepare.assemble_features(model, feature_set))
    return materialize(rows.repartition("row_key").sortWithinPartitions("row_key"))


def assemble_features(spark: SparkSession, base: str, feature_set: str = "base") -> DataFrame:
    """Feature arrays and labels of the model rows without a missing feature."""
    from ..ml import prepare

    rows = prepare.assemble_features(Chain(spark, base).model_table(), feature_set)
    return rows.select("game_id", "season", "features", "label")


def standardize(spark: SparkSession, base: str, feature_set: str = "base") -> DataFrame:
    """Feature arrays scaled to zero mean and unit population deviation."""
    from ..ml import prepare
    from ..session import materialize

    rows = prepare.assemble_features(materialize(Chain(spark, base).model_table()), feature_set)
    return prepare.standardize(rows).select("game_id", "season", "features", "label")


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Six label-balanced, unshuffled folds per season."""
    from ..ml import prepare

    rows = prepare.assemble_features(Chain(spark, base).model_table(), "base")
    return prepare.stratified_folds(rows).select("game_id", "season", "label", "fold")


def pca_variance(spark: SparkSession, base: str) -> DataFrame:
    """Variance share of each principal component of the scaled extended features."""
    from ..config import EXTENDED_FEATURES
    from ..ml import prepare

    return prepare.pca_variance(model_rows(spark, base, "extended"), len(EXTENDED_FEATURES))


def pca_project(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """Scaled extended features projected on the leading principal components."""
    from ..ml import prepare

    return prepare.pca_project(model_rows(spark, base, "extended"), k).select("game_id", "scores", "label")


def logistic_regression(spark: SparkSession, base: str, C: float = 1.0, penalty: str = "l2",
                        fit_intercept: bool = True) -> DataFrame:
    """Held-out accuracy per fold of a penalised logistic classifier on the base features."""
    from ..ml import models

    return models.cv_accuracy(model_rows(spark, base), models.logistic(C, penalty, fit_intercept))


def backtest_accuracy(spark: SparkSession, base: str, C: float = 1.0, penalty: str = "l2") -> DataFrame:
    """Accuracy per season of a logistic classifier fitted on all earlier seasons only."""
    from ..ml import models, prepare
    from ..session import materialize

    rows = prepare.assemble_features(materialize(Chain(spark, base).model_table()), "base")
    return models.season_backtest(rows, models.logistic(C, penalty))


def linear_svm(spark: SparkSession, base: str, C: float = 1.0) -> DataFrame:
    """Held-out accuracy per fold of a soft-margin linear classifier on the base features."""
    from ..ml import models

    return models.cv_accuracy(model_rows(spark, base), models.linear_svm(C))


def decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy per fold of one tree sampling five features per split."""
    from ..ml import models

    return models.cv_accuracy(model_rows(spark, base), models.tree("gini", 5, 6, 8, 4))


def random_forest(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """Held-out accuracy per fold of a bagged forest fitted on the principal-component scores."""
    from ..ml import models, prepare
    from ..session import materialize

    scores = materialize(prepare.pca_project(model_rows(spark, base, "extended"), k))
    return models.cv_accuracy(scores, models.forest(100, "gini", "auto", 5, 4), features="scores")


def kernel_svm(spark: SparkSession, base: str, kind: str = "rbf", C: float = 1.0, degree: int = 3) -> DataFrame:
    """Held-out accuracy per fold of a kernel classifier (Nyström features, linear margin)."""
    from ..ml import kernels, models

    # Kernel features are ten times as wide as the rows they are made of, so rows are moved first.
    mapped = kernels.nystroem_map(models.spread(model_rows(spark, base)), kind, degree)
    return models.cv_accuracy(mapped, models.linear_svm(C), dealt=True)


def knn_classify(spark: SparkSession, base: str, k: int = 15, metric: str = "euclidean",
                 weights: str = "uniform") -> DataFrame:
    """Each model row's label predicted by its k nearest rows of the other folds."""
    from ..ml import neighbors

    return neighbors.knn_classify(model_rows(spark, base), k, metric, weights)


def random_search(spark: SparkSession, base: str, model: str = "logistic", n: int = 10) -> DataFrame:
    """Ten sampled settings of a model cross-validated; the best mean accuracy is marked."""
    from ..ml import search

    return search.random_search(search_rows(Chain(spark, base).model_table()), model, n)


#: Searches per model, and the number of principal components it is fitted on (None: scaled base features).
SEARCHES = [("logistic", 20, None), ("tree", 20, None), ("neighbours", 20, None), ("svm", 10, None), ("forest", 1, 25), ("svm", 10, 25)]


def repeated_search(spark: SparkSession, base: str, searches: list[tuple[str, int, int | None]] = SEARCHES) -> DataFrame:
    """Mean of the best cross-validated scores over repeated searches, one row per model and kind of features.

    A forest is searched once, on component scores of the extended features; support vectors on both kinds.
    """
    from functools import reduce

    from ..ml import search
    from ..session import materialize

    table = materialize(Chain(spark, base).model_table())
    rows = {kind: search_rows(table, kind) for kind in sorted({"extended" if k else "base" for _, _, k in searches})}
    found = []
    for model, times, k in searches:
        scores = search.score_table(rows["extended" if k else "base"], model, times, n_components=k)
        found.append(search.repeated_search(scores).select(F.lit(model).alias("model"), F.lit("components" if k else "scaled").alias("features"), "*"))
    return reduce(DataFrame.unionByName, found)


def best_candidate(spark: SparkSession, base: str, searches: int = 20) -> DataFrame:
    """Best candidate per search from the score table of repeated neighbour searches."""
    from ..ml import search

    return search.best_candidate(search.score_table(search_rows(Chain(spark, base).model_table()), searches=searches))


def upcoming_picks(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """The side of the spread to take in every upcoming game, by the model that did best on past games.

    The model and its setting are chosen by cross-validation and refitted on all games up to the last archived day.
    """
    from ..ml import search
    from ..session import materialize

    c = Chain(spark, base)
    known = c.archived.agg(F.max("game_date")).scalar()
    rows = search_rows(c.model_table().where(F.col("game_date") <= known))
    games = materialize(upcoming.upcoming_features(teams.team_games(c.archived), c.odds))
    return upcoming.picks(games, c.odds, rows, search.choose(rows, seed=seed))


# ---- incremental loads ------------------------------------------------------------------


def merge_player_lines(spark: SparkSession, base: str, batch_unit: str = "month") -> DataFrame:
    """Archived lines upserted batch by batch (by load month, latest loads first).

    Batches go in reverse load order so that late and reloaded lines meet older versions
    already stored; the result equals a full rebuild of the archived player games.
    """
    from ..operators import merge
    from ..session import new_run_dir

    table = new_run_dir(spark, "player_games")
    merge.merge_batches(spark, table, Chain(spark, base).inputs.player_lines, batch_unit)
    return merge.player_games_table(spark, table)


def streamed_scoreboard_games(spark: SparkSession, base: str) -> DataFrame:
    """Scoreboard games kept current by a stream over the stored scoreboard pages."""
    from ..session import new_run_dir
    from ..streaming import scoreboards

    run = new_run_dir(spark, "scoreboard-stream")
    q = scoreboards.start(spark, Chain(spark, base).inputs.path("scoreboard_pages"), f"{run}/log", f"{run}/checkpoint")
    q.awaitTermination()
    return scoreboards.resolve(spark, f"{run}/log")


def streamed_team_games(spark: SparkSession, base: str) -> DataFrame:
    """Club games kept current by a stream over the archived player-line export."""
    from ..session import new_run_dir
    from ..streaming import team_games as stream_teams

    inputs = Chain(spark, base).inputs
    run = new_run_dir(spark, "team-games-stream")
    q = stream_teams.start(spark, inputs.path("player_lines"), f"{run}/lines", f"{run}/team_games",
                           f"{run}/checkpoint", inputs.player_lines.schema)
    q.awaitTermination()
    return stream_teams.read(spark, f"{run}/team_games")


def streamed_team_games_reference(spark: SparkSession, base: str) -> DataFrame:
    """Club games of the archived export alone, computed in one batch (the stream's target)."""
    return teams.team_games(Chain(spark, base).archived.repartition("game_id"))


def season_rebuild(spark: SparkSession, base: str, seasons: list[int] | None = None) -> DataFrame:
    """Every stage rebuilt for the chosen seasons (all by default), with rows per stage and season."""
    from ..session import new_run_dir
    from .rebuild import rebuild_seasons

    return rebuild_seasons(spark, base, new_run_dir(spark, "stages"), seasons)
