-- Storing the raw tables by day loses and changes nothing.
SELECT * FROM raw_tables
