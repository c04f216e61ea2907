"""Tests that approximate reports are within tolerance of the exact values."""

from rinkbook.plans.lines.queries import approx_odds_quantiles
from tests.support import reference_sql_to_pandas


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, tables):
    lines = reference_sql_to_pandas("closing_prices", tables)
    markets = {f"{market}_odds_numeric": market for market in ("ml", "tot", "pl")}
    quotes = lines.rename(columns=markets).melt("season", markets.values()).dropna()
    groups = quotes.groupby(["season", "variable"])
    report = approx_odds_quantiles(spark, tables).collect()
    assert len(report) == groups.ngroups
    for row in report:
        prices = groups.get_group((row.season, row.market)).value.to_numpy()
        assert row.prices == len(prices)
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert estimate in prices
            assert (
                (prices < estimate).mean() - 0.001
                <= quantile
                <= (prices <= estimate).mean() + 0.001
            )
