-- All stored days of the raw archive.
SELECT * FROM raw_tables
