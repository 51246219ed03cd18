-- uses shared
SELECT course_id, cmid, quiz_name, attempts, unique_students, mean_score_pct, median_score_pct, pass_rate_pct,
    mean_duration_min,
    CASE WHEN scored = 0 THEN NULL WHEN m < 60 AND pass_rate_pct >= 50 THEN 'marginal'
         WHEN pass_rate_pct < 50 THEN 'needs_review' ELSE 'performing_well' END AS score_label,
    CASE WHEN scored = 0 THEN NULL WHEN pass_rate_pct < 70 THEN 'needs_practice' ELSE 'healthy' END AS pass_label,
    CASE WHEN pairs < 3 THEN NULL WHEN r > 0.3 THEN 'positive' WHEN r < -0.3 THEN 'negative' ELSE 'unrelated' END AS time_label
FROM quiz_numbers
