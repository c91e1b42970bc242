-- uses: good_runs
SELECT * FROM listed JOIN good_runs USING (feed, run_date)
