-- uses shared
SELECT course_id, 'quiz' AS kind, cmid, quiz_name AS name, attempts AS rows, pass_rate_pct AS headline_pct,
    CASE WHEN scored = 0 THEN NULL WHEN m < 60 AND pass_rate_pct >= 50 THEN 'marginal'
         WHEN pass_rate_pct < 50 THEN 'needs_review' ELSE 'performing_well' END AS label
FROM quiz_numbers
UNION ALL
SELECT course_id, 'assign', cmid, assign_name, submissions, ontime_pct,
    CASE WHEN ontime_pct IS NULL THEN NULL WHEN ontime_pct < 60 THEN 'low_ontime' ELSE 'mostly_ontime' END
FROM assign_numbers
UNION ALL
SELECT course_id, 'h5pactivity', cmid, h5p_name, passed + failed, pass_rate_pct,
    CASE WHEN pass_rate_pct < 50 THEN 'too_difficult' ELSE 'engaged' END
FROM h5p_numbers
UNION ALL
SELECT course_id, 'forum', cmid, forum_name, posts, active_pct, CASE WHEN active_pct < 40 THEN 'minimal' ELSE 'discussion' END
FROM forum_numbers
UNION ALL
SELECT course_id, 'data', cmid, database_name, entries, NULL, NULL FROM data_numbers
