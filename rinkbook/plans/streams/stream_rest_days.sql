-- Once everything has arrived, the maintained rest days equal those worked out in a batch.
-- uses: rest_days
SELECT * FROM rest_days
