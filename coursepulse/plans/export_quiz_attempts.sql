-- uses shared
SELECT * FROM quiz_facts
