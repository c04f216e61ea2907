-- The goalie tables of the raw archive.
SELECT * FROM raw_tables WHERE contains(xpath, '_goalies')
