-- The requested days of each site.
-- uses: backfill_day_plan
SELECT site, game_date, requests FROM backfill_day_plan
