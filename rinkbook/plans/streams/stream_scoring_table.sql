-- Once everything has arrived, the maintained scoring table equals the one built in a batch.
-- uses: scoring_table
SELECT * FROM scoring_table
