-- uses: landed
WITH days AS (
    SELECT *, lag(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS day_before FROM good_runs
), earlier AS (
    SELECT days.feed, days.run_date, name, body AS old_body
    FROM days JOIN landed ON landed.feed = days.feed AND landed.run_date = day_before
), changes AS (
    SELECT feed, run_date, name, object_key,
           CASE WHEN old_body IS NULL THEN 'added' WHEN body IS NULL THEN 'removed'
                WHEN body = old_body THEN 'unchanged' ELSE 'changed' END AS change
    FROM landed FULL JOIN earlier USING (feed, run_date, name)
)
SELECT feed, run_date, name, change,
       CASE WHEN change <> 'removed'
            THEN max(if(change = 'unchanged', NULL, object_key)) OVER (PARTITION BY feed, name ORDER BY run_date)
       END AS stored_key
FROM changes
