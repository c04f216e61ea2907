"""Build and parse the URLs and element ids that identify games, tables and teams on a results site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkbook.functions.parsing import strip_affixes

# Site naming patterns: the daily index, game page links, element ids of target tables and their wrappers,
# and the table kind and game situation suffixes that follow a team code.
INDEX_PATH = "/boxscores/index.fcgi?"
GAME_LINK = "/boxscores/[0-9]{6,}"
TARGET_TABLE_ID = "_(skaters|goalies|adv)|penalty|scoring"
WRAPPER_ID = "_(link|div|sh)|(div|all|switcher)_"
TABLE_KIND = "_(skaters|goalies|adv_?)"
SITUATION = "(ALL|CL)(5v5|All|PP|SH|EV)"
XPATH_START, XPATH_END = '//*[@id="', '"]'

# Team kinds have one table per team; shared kinds have one table covering both teams.
TEAM_KINDS = ("goalies", "skaters", "adv")
SHARED_KINDS = ("penalty", "scoring")
SCOPES = ("shared", "team")


def index_url(base_url: Column, day: Column) -> Column:
    """Build the URL of the index page for a day's games. Month and day are not zero-padded."""
    query = F.format_string(
        "month=%d&day=%d&year=%d", F.month(day), F.dayofmonth(day), F.year(day)
    )
    return F.when(day.isNotNull(), F.concat(base_url, F.lit(INDEX_PATH), query))


def is_index_url(url: Column) -> Column:
    """Return whether a URL points to a daily index page."""
    return url.contains(INDEX_PATH)


def site_of_index_url(url: Column) -> Column:
    """Extract the scheme and host from a daily index URL."""
    return F.substring_index(url, INDEX_PATH, 1)


def site_of_game_url(url: Column) -> Column:
    """Extract the scheme and host from a game URL. URLs in other formats are returned unchanged."""
    return F.substring_index(url, "/boxscores/", 1)


def game_id_from_url(url: Column) -> Column:
    """Extract the game id, which is the page's file name without ``.html``."""
    return strip_affixes(F.substring_index(url, "/", -1), suffix=".html")


def xpath_from_table_id(table_id: Column) -> Column:
    """Build the XPath that selects the element with this id."""
    return F.concat(F.lit(XPATH_START), table_id, F.lit(XPATH_END))


def table_id_from_xpath(xpath: Column) -> Column:
    """Extract the element id from an XPath."""
    return strip_affixes(xpath, XPATH_START, XPATH_END)


def team_from_table_id(table_id: Column) -> Column:
    """Extract the team code: ``AAA_adv_CL5v5`` gives ``AAA``. Return null for shared tables."""
    team_code = F.regexp_replace(
        F.regexp_replace(table_id, TABLE_KIND, ""), SITUATION, ""
    )
    return F.when(~table_id.isin(*SHARED_KINDS), team_code)


def situation_from_table_id(table_id: Column) -> Column:
    """Extract the game situation, such as ``CL5v5``, from an advanced stats table id, or null if absent."""
    return F.regexp_substr(table_id, F.lit(SITUATION))


def table_scope(table_id: Column) -> Column:
    """Return ``shared`` for tables that cover both teams, otherwise ``team``."""
    return F.when(table_id.isin(*SHARED_KINDS), "shared").otherwise("team")


def kind_from_table_id(table_id: Column) -> Column:
    """Return the table kind: a shared table's id, the first team kind matching ``_<kind>``, or ``other``."""
    kind_matches = [F.when(table_id.contains(f"_{kind}"), kind) for kind in TEAM_KINDS]
    return F.coalesce(
        F.when(table_id.isin(*SHARED_KINDS), table_id), *kind_matches, F.lit("other")
    )


def table_kind(xpath: Column) -> Column:
    """Return the first table kind that matches a substring of the XPath, or ``other``."""
    kind_matches = [
        F.when(xpath.contains(kind), kind) for kind in TEAM_KINDS + SHARED_KINDS
    ]
    return F.coalesce(*kind_matches, F.lit("other"))
