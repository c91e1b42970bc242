-- uses: entries
SELECT * FROM entries
