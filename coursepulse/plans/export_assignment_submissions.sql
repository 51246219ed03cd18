-- uses shared
SELECT * FROM assign_facts
