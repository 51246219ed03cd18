-- uses shared
SELECT course_id, kind, instance, name, sumgrades, grade, timeopen, timeclose, timelimit, attempts,
    allowsubmissionsfromdate, duedate, cutoffdate
FROM settings
