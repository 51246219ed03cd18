-- uses shared
SELECT * FROM forum_facts
