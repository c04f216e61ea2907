"""The fact table of settled bets: scores, opponent, both teams' rest days, closing prices and returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.odds import american_to_decimal, net_return
from rinkbook.functions.parsing import finite_or_null
from rinkbook.operators.lines import closing_lines, with_decimal_odds
from rinkbook.operators.rest import (
    SCHEDULE_ENTRY_KEYS,
    TEAM_DAY_KEYS,
    rest_days,
    schedule_gaps,
)
from rinkbook.operators.tables import complete_cases

GAME_TEAM_KEYS = ["game_id", "team_abbr"]
REST_COLUMNS = ["team_days_off", "opp_days_off"]


def _won() -> Column:
    return (F.col("total_goals") > F.col("total_goals_alwd")).cast("int")


def join_for_both_sides(
    games: DataFrame, metrics: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Left-join a metric for both the team and the opponent as the two ``output_cols``; null if unmatched.

    ``metrics`` has three columns: a join key shared with ``games``, the team, and the metric. Both joins
    use the same projection so that Spark computes and shuffles it once. The team join runs last, which
    leaves the result partitioned for a subsequent join on the team.
    """
    join_key = metrics.columns[0]
    lookup = metrics.toDF("_shared", "_team", "_figure")
    columns = [*games.columns, *output_cols]
    for team_col, output_col in zip(["opp_abbr", "team_abbr"], reversed(output_cols)):
        games = games.join(
            lookup,
            [F.col(join_key) == F.col("_shared"), F.col(team_col) == F.col("_team")],
            "left",
        )
        games = games.withColumnRenamed("_figure", output_col).drop("_shared", "_team")
    return games.select(*columns)


def join_rest(games: DataFrame, rest: DataFrame) -> DataFrame:
    """Add the team's and the opponent's rest days before the game; null for a team's first game."""
    return join_for_both_sides(
        games, rest.select(*GAME_TEAM_KEYS, "team_days_off"), REST_COLUMNS
    )


def add_schedule_rest(games: DataFrame) -> DataFrame:
    """Add both teams' rest days derived from the schedule, which may include unplayed games."""
    rest = rest_days(games).select(*SCHEDULE_ENTRY_KEYS, "team_days_off")
    opp_rest = rest.withColumnsRenamed(
        {"team_abbr": "opp_abbr", "team_days_off": "opp_days_off"}
    )
    with_rest = games.join(opp_rest, opp_rest.columns[:-1], "left").join(
        rest, SCHEDULE_ENTRY_KEYS, "left"
    )
    return with_rest.select(*schemas.MATCHUPS.names)


def build_dated_matchups(
    scoring: DataFrame, games: DataFrame, gaps: DataFrame | None = None
) -> DataFrame:
    """Return matchups with rest days for both teams, once per date that ``scoring`` has for the game and team.

    When ``games`` is a small subset of the history, pass the :func:`schedule_gaps` of just those games as ``gaps``.
    """
    gaps = schedule_gaps(scoring) if gaps is None else gaps
    with_rest = complete_cases(join_rest(games.drop("game_date"), gaps))
    return with_rest.join(gaps.select(*SCHEDULE_ENTRY_KEYS), GAME_TEAM_KEYS).select(
        *schemas.MATCHUPS.names
    )


def join_dated_matchups(
    scoring: DataFrame, matchups: DataFrame, bucketed_by_day: bool
) -> DataFrame:
    """Inner-join scoring rows to the output of :func:`build_dated_matchups`, adding opponent and rest days.

    Set ``bucketed_by_day`` for tables bucketed by team and date. Spark uses bucketing only if it covers all
    join keys, so the game id is then matched with a range predicate, which is not treated as a join key.
    """
    matchup_id = F.col("_game_id")
    same_game = (
        F.col("game_id").between(matchup_id, matchup_id)
        if bucketed_by_day
        else F.col("game_id") == matchup_id
    )
    joined = scoring.join(
        matchups.withColumnRenamed("game_id", "_game_id"), TEAM_DAY_KEYS
    ).filter(same_game)
    return joined.select(*scoring.columns, "opp_abbr", *REST_COLUMNS)


def join_opponent(scoring: DataFrame, games: DataFrame) -> DataFrame:
    """Left-join the opponent and any other ``games`` columns on game and team, ignoring the date."""
    return scoring.join(games.drop("game_date"), GAME_TEAM_KEYS, "left")


def join_lines(scoring: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join prices on team and date, as lines have no game id. Each matching line produces a row."""
    return scoring.join(prices, TEAM_DAY_KEYS, "left")


def settle_bets(bets: DataFrame) -> DataFrame:
    """Add the outcome and the net return of a one-unit stake on the moneyline and on the puck line.

    A tie loses on the moneyline, and a margin that exactly cancels the handicap loses on the puck line.
    """
    goals = F.col("total_goals")
    conceded = F.col("total_goals_alwd")
    covered = (goals - conceded + F.col("pl_handicap") > 0).cast("int")
    return bets.withColumns(
        {
            "goals_game_total": goals + conceded,
            "puck_difference": goals - conceded,
            "win_loss_res_binary": _won(),
            "puck_line_res_binary": covered,
            "ml_net_ret": net_return(_won(), F.col("ml_odds_numeric")),
            "pl_net_ret": net_return(covered, F.col("pl_odds_numeric")),
        }
    )


def join_opponent_and_rest(
    scoring: DataFrame, games: DataFrame, rest: DataFrame | None = None
) -> DataFrame:
    """Add the opponent and both teams' rest days: the step of :func:`scores_odds_table` that needs no lines."""
    matchups = join_rest(games, rest_days(scoring) if rest is None else rest)
    return join_opponent(scoring, matchups).select(
        *scoring.columns, "opp_abbr", *REST_COLUMNS
    )


def settle_matched(
    matched: DataFrame, lines: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Join closing lines to scoring rows with opponent and rest days, drop incomplete rows and settle the bets."""
    prices = closing_lines(lines, *passthrough_cols)
    line_cols = [name for name in prices.columns if name not in TEAM_DAY_KEYS]
    complete_df = complete_cases(
        join_lines(matched, prices).select(*matched.columns, *line_cols)
    )
    return settle_bets(with_decimal_odds(complete_df))


def scores_odds_table(
    scoring: DataFrame,
    games: DataFrame,
    lines: DataFrame,
    rest: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Settle every scoring row that has an opponent, rest days for both teams and a complete closing line.

    Pass ``rest`` when ``scoring`` is only part of the history. Rest days are joined to the narrow game table
    first to minimize shuffles of the wide scoring rows. Because incomplete rows are dropped, Spark runs
    all joins as inner joins and pushes the filters down to the scans. ``passthrough_cols`` lists additional
    columns of ``lines`` to keep, such as the source file.
    """
    return settle_matched(
        join_opponent_and_rest(scoring, games, rest), lines, passthrough_cols
    )


def moneyline_results(scoring: DataFrame) -> DataFrame:
    """Return a ``won`` flag for each game and team where both teams' goals are known."""
    return complete_cases(
        scoring.select("game_id", *TEAM_DAY_KEYS, _won().alias("won"))
    )


def moneyline_prices(lines: DataFrame) -> DataFrame:
    """Return the closing moneylines that have a team, a date and a finite price."""
    return complete_cases(
        lines.select(
            *TEAM_DAY_KEYS, finite_or_null(F.col("close_ml")).alias("close_ml")
        )
    )


def settle_moneyline(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Settle moneyline bets only, without requiring rest days or any other market."""
    profit = net_return(F.col("won"), american_to_decimal(F.col("close_ml")))
    return results.join(prices, TEAM_DAY_KEYS).select(
        "game_id",
        "game_date",
        "team_abbr",
        "close_ml",
        "won",
        profit.alias("ml_net_ret"),
    )
