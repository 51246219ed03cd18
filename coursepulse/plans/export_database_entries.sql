-- uses shared
SELECT * FROM data_facts
