-- uses shared
SELECT course_id, cmid, database_name, entries FROM data_numbers
