-- uses shared
, enrolled AS (SELECT course_id, count(DISTINCT userid) AS n FROM enrolments GROUP BY ALL)
SELECT f.course_id,
    count(*) FILTER (WHERE kind = 'quiz') AS quiz_rows,
    count(*) FILTER (WHERE kind = 'assign') AS assign_rows,
    count(*) FILTER (WHERE kind = 'h5pactivity') AS h5p_rows,
    count(*) FILTER (WHERE kind = 'forum') AS forum_rows,
    count(*) FILTER (WHERE kind = 'data') AS data_rows,
    count(DISTINCT anon_user) AS active_students,
    coalesce(any_value(e.n), 0) AS enrolled
FROM all_facts f LEFT JOIN enrolled e ON e.course_id = f.course_id
GROUP BY f.course_id
