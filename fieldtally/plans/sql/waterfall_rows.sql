-- uses: shown_rows
SELECT * FROM shown_rows
