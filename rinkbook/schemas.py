"""Explicit schemas for the jobs' input and intermediate tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
GRID = ArrayType(ArrayType(TEXT))


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CRAWL_REQUESTS = struct(request_id=LONG, site=TEXT, date_from=TEXT, date_to=TEXT)

SITE_PAGES = struct(
    fetch_id=LONG, fetched_at=TIMESTAMP, game_date=DATE, url=TEXT, html=TEXT
)

ODDS_WORKBOOKS = struct(file_name=TEXT, modified_at=TIMESTAMP, content=BinaryType())

RAW_TABLES = struct(
    fetch_id=LONG,
    game_date=DATE,
    query_url=TEXT,
    boxscore_url=TEXT,
    xpath=TEXT,
    grid=GRID,
    error=TEXT,
)

# Tables extracted from a single fetch, whether or not an index page links to it.
PAGE_TABLES = struct(
    fetch_id=LONG, game_date=DATE, boxscore_url=TEXT, xpath=TEXT, grid=GRID, error=TEXT
)

ODDS_ROWS = struct(file_name=TEXT, row_idx=INT, n_cols=INT, cells=ArrayType(TEXT))

TEAM_ALIASES = struct(team=TEXT, team_abbr=TEXT)

TEAM_GAMES = struct(game_id=TEXT, game_date=DATE, team_abbr=TEXT, opp_abbr=TEXT)

# Games with rest days for both teams.
MATCHUPS = StructType([*TEAM_GAMES, *struct(team_days_off=INT, opp_days_off=INT)])

TEAM_SCORING = struct(
    game_id=TEXT,
    game_date=DATE,
    team_abbr=TEXT,
    ot=INT,
    q1=INT,
    q2=INT,
    q3=INT,
    shtout=INT,
    total_goals=INT,
    ot_alwd=INT,
    q1_alwd=INT,
    q2_alwd=INT,
    q3_alwd=INT,
    shtout_alwd=INT,
    total_goals_alwd=INT,
    home_away=TEXT,
    shootout_flag=TEXT,
)

GOALIE_GAMES = struct(
    game_id=TEXT,
    game_date=DATE,
    team_abbr=TEXT,
    player=TEXT,
    decision=TEXT,
    ga=INT,
    sa=INT,
    toi=DOUBLE,
)

# Goalie rows as published, with the index of the source grid row.
GOALIE_TABLE = struct(
    game_id=TEXT,
    game_date=DATE,
    table_id=TEXT,
    team_abbr=TEXT,
    row_idx=INT,
    player=TEXT,
    decision=TEXT,
    ga=INT,
    sa=INT,
    sv_pct=DOUBLE,
    toi=DOUBLE,
)

BOOK_LINES = struct(
    team_abbr=TEXT,
    game_date=DATE,
    season=TEXT,
    home_away=TEXT,
    q1=INT,
    q2=INT,
    q3=INT,
    total=INT,
    open_ml=DOUBLE,
    close_ml=DOUBLE,
    puck_line=DOUBLE,
    puck_line_odds=DOUBLE,
    open_total=DOUBLE,
    open_total_odds=DOUBLE,
    close_total=DOUBLE,
    close_total_odds=DOUBLE,
)

# The odds desk's notes on whether a team's total odds apply to the over or the under.
TOTAL_SIDES = struct(note_id=LONG, team_abbr=TEXT, game_date=DATE, total_side=TEXT)

# Betting lines with their source file and sheet row.
SHEET_LINES = StructType([*struct(file_name=TEXT, row_idx=INT), *BOOK_LINES])

SCORES_ODDS = StructType(
    [
        *TEAM_SCORING,
        *struct(opp_abbr=TEXT, team_days_off=INT, opp_days_off=INT, season=TEXT),
        *struct(ml_odds_amer=DOUBLE, tot_handicap=DOUBLE, tot_odds_amer=DOUBLE),
        *struct(pl_handicap=DOUBLE, pl_odds_amer=DOUBLE),
        *struct(
            ml_odds_numeric=DOUBLE, tot_odds_numeric=DOUBLE, pl_odds_numeric=DOUBLE
        ),
        *struct(
            goals_game_total=INT,
            puck_difference=INT,
            win_loss_res_binary=INT,
            puck_line_res_binary=INT,
        ),
        *struct(ml_net_ret=DOUBLE, pl_net_ret=DOUBLE),
    ]
)

TABLES = {
    "crawl_requests": CRAWL_REQUESTS,
    "site_pages": SITE_PAGES,
    "odds_workbooks": ODDS_WORKBOOKS,
    "raw_tables": RAW_TABLES,
    "odds_rows": ODDS_ROWS,
    "team_aliases": TEAM_ALIASES,
    "team_games": TEAM_GAMES,
    "team_scoring": TEAM_SCORING,
    "goalie_games": GOALIE_GAMES,
    "book_lines": BOOK_LINES,
    "total_sides": TOTAL_SIDES,
    "late_goalie_games": GOALIE_GAMES,
}
