-- uses shared
SELECT course_id, CAST(make_timestamp(event_unix * 1000000) AS DATE) AS day, kind, count(*) AS rows
FROM all_facts WHERE event_unix IS NOT NULL AND event_unix <> 0 GROUP BY ALL
