-- uses: served_rows
SELECT * EXCLUDE (n_matches) FROM served_rows
