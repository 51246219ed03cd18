-- uses shared
SELECT course_id, kind, cmid FROM selection
