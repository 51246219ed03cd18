-- uses shared
SELECT l.course_id, l.kind, l.cmid, l.instance, l.listing_name, a.name AS module_name
FROM listed l JOIN activities a ON a.course_id = l.course_id AND a.kind = l.kind AND a.cmid = l.cmid
WHERE l.kind IN ('h5pactivity', 'forum', 'data')
