-- The goals that count per game, team and period.
-- uses: scoring_table
SELECT game_id, game_date, team_abbr,
    unnest(['Q1', 'Q2', 'Q3', 'OT', 'SHTOUT']) AS period, unnest([q1, q2, q3, ot, shtout])::BIGINT AS goals
FROM scoring_table
