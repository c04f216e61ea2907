-- The CSV copies of the box-score tables hold as many rows per day as the typed ones.
-- uses: save_tables
SELECT * FROM save_tables
