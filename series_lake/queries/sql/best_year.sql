-- uses: best_years
SELECT * FROM best_years
