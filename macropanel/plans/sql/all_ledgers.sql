-- uses: headed_rows
SELECT * FROM headed_rows
