-- uses shared
SELECT course_id, cmid, attemptid, quiz_name, anon_user, raw_score, score_pct, duration_seconds FROM quiz_facts
