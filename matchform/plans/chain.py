"""The stage graph from landed tables to labelled matchups.

``Chain`` builds each stage lazily from the one before it. Apart from row counts, which
Parquet files state, nothing is computed until a job acts on a result, so Spark plans each query
as one job over the landed tables and prunes whatever that query does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions import text
from ..operators import archive, context, crawl, matchups, teams
from ..operators.partitions import parts_for
from ..sources import odds as odds_src
from ..sources import pages, routing
from ..sources.tables import Inputs

#: Player lines of one box-score page, about.
LINES_PER_PAGE = 24


class Chain:
    def __init__(self, spark: SparkSession, base: str, seasons: list[int] | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, base)
        self.seasons = seasons

    def _only_seasons(self, df: DataFrame) -> DataFrame:
        if self.seasons is None:
            return df
        return df.filter(df["season"].isin(list(self.seasons)))

    @cached_property
    def archived_lines(self) -> int:
        return self.inputs.player_lines.count()

    @cached_property
    def player_parts(self) -> int:
        """Parts to shuffle the rows of both sources into."""
        return parts_for(self.spark, self.archived_lines + LINES_PER_PAGE * self.inputs.boxscore_pages.count())

    @cached_property
    def lines(self) -> DataFrame:
        # Lines of one game share its date, so seasons are picked before lines are grouped.
        lines = self.inputs.player_lines
        if self.seasons is not None:
            lines = lines.filter(text.season_of(text.parse_mdy(lines["game_date"])).isin(list(self.seasons)))
        return lines

    @cached_property
    def archived(self) -> DataFrame:
        return archive.archive_player_games(self.lines, partitions=parts_for(self.spark, self.archived_lines))

    @cached_property
    def scoreboard(self) -> DataFrame:
        return self._only_seasons(pages.scoreboard_games(self.inputs.scoreboard_pages))

    @cached_property
    def box_lines(self) -> DataFrame:
        return pages.boxscore_lines(self.inputs.boxscore_pages)

    @cached_property
    def crawled(self) -> DataFrame:
        return crawl.crawled_player_games(self.box_lines, self.scoreboard)

    @cached_property
    def player_games(self) -> DataFrame:
        return crawl.combine_player_games(self.archived, self.crawled, self.player_parts)

    def _team_games(self, checks: bool) -> DataFrame:
        # Archived rows are summed where their game lies, so that club sums are moved instead of players.
        shared = archive.games_among(self.lines, self.scoreboard)
        columns = [*teams.SUMMED_COLUMNS, *(["team_score", "seconds_played"] if checks else [])]
        lines = archive.archive_player_games(self.lines, True, parts_for(self.spark, self.archived_lines), columns)
        crawled = self.crawled
        if checks:
            lines, crawled = teams.with_checks(lines), teams.with_checks(crawled)
        summed = teams.summed_in_place(lines, archive.GAME_KEY, shared, checks)
        highest = ["recorded_score"] if checks else None
        return teams.team_games(crawl.combine_player_games(summed, crawled.select(summed.columns), self.player_parts, highest), checks=checks)

    @cached_property
    def team_games(self) -> DataFrame:
        return self._team_games(False)

    @cached_property
    def checked_team_games(self) -> DataFrame:
        """``team_games`` with the highest score recorded by either source, and the number of player rows without points."""
        return self._team_games(True)

    @cached_property
    def distances(self) -> DataFrame:
        return routing.distances(self.inputs.distance_responses)

    @cached_property
    def odds(self) -> DataFrame:
        return odds_src.odds_games(self.inputs.odds_lines, self.inputs.name_aliases, self.inputs.teams)

    def _dims(self):
        return self.inputs.teams, self.inputs.cities, self.distances, self.odds

    @cached_property
    def team_context(self) -> DataFrame:
        return context.team_context(self.team_games, *self._dims())

    def team_form(self, include_current: bool = False) -> DataFrame:
        return context.team_form(self.team_games, *self._dims(), include_current=include_current)

    def matchups(self, include_current: bool = False) -> DataFrame:
        return matchups.matchups(self.team_form(include_current), self.odds)

    def feature_matrix(self, include_current: bool = False) -> DataFrame:
        return matchups.feature_matrix(self.matchups(include_current))

    def labelled(self, include_current: bool = False) -> DataFrame:
        return matchups.labelled(self.feature_matrix(include_current))

    def model_table(self, include_current: bool = False) -> DataFrame:
        return matchups.model_table(self.feature_matrix(include_current))
