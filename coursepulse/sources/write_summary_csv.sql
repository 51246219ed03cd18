-- uses shared
SELECT course_id, 'quizzes' AS file, row_number() OVER (PARTITION BY course_id ORDER BY cmid::VARCHAR)::INTEGER AS line,
    quiz_name AS label, cmid
FROM quiz_numbers
UNION ALL
SELECT course_id, 'assignments', row_number() OVER (PARTITION BY course_id ORDER BY cmid::VARCHAR)::INTEGER, assign_name, cmid
FROM assign_numbers
UNION ALL
SELECT course_id, 'forum_' || cmid || '_summary', row_number() OVER (PARTITION BY course_id, cmid ORDER BY anon_user)::INTEGER, anon_user, cmid
FROM (SELECT course_id, cmid, anon_user FROM forum_facts WHERE anon_user IS NOT NULL GROUP BY ALL)
