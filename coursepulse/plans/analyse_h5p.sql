-- uses shared
SELECT course_id, cmid, h5p_name, passed, failed, pass_rate_pct,
    CASE WHEN pass_rate_pct < 50 THEN 'too_difficult' ELSE 'engaged' END AS label
FROM h5p_numbers
