"""Form as known on a morning equals form computed from only the rows that had arrived by then."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchform.config import BASE_SIDE_FEATURES, STATS
from matchform.functions.ratios import ratio_columns
from matchform.plans import jobs
from matchform.plans.chain import Chain


def _direct(spark, base: str, day) -> dict:
    chain = Chain(spark, base)
    for table, arrival in (("player_lines", "loaded_at"), ("scoreboard_pages", "fetched_at"), ("boxscore_pages", "fetched_at")):
        chain.inputs._frames[table] = chain.inputs.table(table).filter(F.col(arrival) < F.lit(day).cast("timestamp"))
    clubs = chain.team_games.filter(F.col("game_date") < F.lit(day)).withColumns({"drb": F.expr("trb - orb"), "opp_drb": F.expr("opp_trb - opp_orb")})
    means = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in (*STATS, "opp_orb", "drb", "opp_drb")]
    form = clubs.groupBy("season", "team").agg(F.count("*").alias("games_known"), *means)
    form = form.withColumns({c: r for c, r in ratio_columns().items() if c in BASE_SIDE_FEATURES})
    return {(r.season, r.team): tuple(r)[2:] for r in form.select("season", "team", "games_known", *BASE_SIDE_FEATURES).collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_form_equals_a_run_on_the_rows_known_by_then(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    rows = [r for r in jobs.form_as_known(spark, base).collect()]
    assert len(rows) == Chain(spark, base).team_games.count()
    days = sorted({r.game_date for r in rows if r.game_date})
    for day in (days[0], days[len(days) // 3], days[-12], days[-1]):
        expected = _direct(spark, base, day)
        for r in (r for r in rows if r.game_date == day):
            got = (r.games_known, *[r[c] for c in BASE_SIDE_FEATURES])
            assert got == pytest.approx(expected.get((r.season, r.team), (0, *[None] * 9)), abs=1e-9), (day, r.team)
            assert r.games_before == sum(o.game_date is not None and o.game_date < day and (o.season, o.team) == (r.season, r.team) for o in rows)
