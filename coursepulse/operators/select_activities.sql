-- uses shared
SELECT course_id, kind, cmid, instance, name FROM activities
