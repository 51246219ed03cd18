-- uses shared
SELECT a.course_id, a.cmid, a.instance AS quizid, r.userid,
    'mod_quiz_get_user_attempts' AS function, 'all' AS status
FROM activities a JOIN roster r ON r.course_id = a.course_id
WHERE a.kind = 'quiz'
