-- uses shared
SELECT course_id, cmid, forum_name, posts, active_users, single_post_users, total_users, active_pct,
    CASE WHEN active_pct < 40 THEN 'minimal' ELSE 'discussion' END AS label
FROM forum_numbers
