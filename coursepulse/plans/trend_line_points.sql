-- uses shared
, pairs AS (
    SELECT course_id, cmid, duration_minutes AS x, score_pct AS y FROM quiz_facts
    WHERE duration_minutes IS NOT NULL AND score_pct IS NOT NULL
), fit AS (
    SELECT course_id, cmid, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS x_min, max(x) AS x_max
    FROM pairs GROUP BY ALL HAVING count(*) >= 3 AND regr_sxx(y, x) > 0
), pts AS (
    SELECT course_id, cmid, slope, intercept, i::INTEGER AS i,
        CASE WHEN i = 199 THEN x_max ELSE x_min + i * (x_max - x_min) / 199 END AS x
    FROM fit, range(200) t(i)
)
SELECT course_id, cmid, i, x, slope * x + intercept AS y FROM pts
