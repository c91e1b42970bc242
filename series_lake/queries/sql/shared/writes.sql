SELECT DISTINCT *,
       CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(updated_at AS TIMESTAMP) END AS written_at
FROM manifest_log
