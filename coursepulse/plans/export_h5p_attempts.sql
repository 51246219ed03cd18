-- uses shared
SELECT * FROM h5p_facts
