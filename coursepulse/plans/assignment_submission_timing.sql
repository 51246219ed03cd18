-- uses shared
, timing AS (
    SELECT course_id, cmid,
        count(time_to_submit_hours) AS timed,
        sum(time_to_submit_hours::DECIMAL(32, 3))::DOUBLE / nullif(count(time_to_submit_hours), 0) AS mean_raw,
        list_sort(list(time_to_submit_hours) FILTER (WHERE time_to_submit_hours IS NOT NULL)) AS s,
        count(*) FILTER (WHERE submitted_unix IS NOT NULL AND duedate > 0) AS with_deadline,
        count(*) FILTER (WHERE submitted_unix IS NOT NULL AND duedate > 0 AND submitted_unix <= duedate
                         AND submitted_unix > duedate - 86400) AS last_day
    FROM assign_facts GROUP BY course_id, cmid
)
SELECT course_id, cmid, timed,
    round_even(mean_raw * 10, 0) / 10 AS mean_hours,
    round_even((0.5 * s[(len(s) + 1) // 2] + 0.5 * s[len(s) // 2 + 1]) * 10, 0) / 10 AS median_hours,
    with_deadline, last_day,
    printf('%.1f', 100.0::DOUBLE * last_day / nullif(with_deadline, 0))::DOUBLE AS last_day_pct
FROM timing
