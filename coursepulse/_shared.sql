-- Common CTEs of the result SQL: selection, module dimension, listings and the five fact tables.
WITH
sel_lists AS (
    UNPIVOT (SELECT course_id, quiz, assign, h5pactivity, forum, "data" FROM selections)
    ON quiz, assign, h5pactivity, forum, "data" INTO NAME kind VALUE lst
),
sel_tokens AS (
    SELECT course_id, kind, trim(unnest(string_split(lst, ',')), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS tok
    FROM sel_lists
),
selection AS (
    SELECT DISTINCT course_id, kind, TRY_CAST(tok AS BIGINT) AS cmid
    FROM sel_tokens WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
),
modules AS (
    SELECT course_id, cmid, modname, instance, name FROM course_modules
    WHERE cmid IS NOT NULL AND cmid <> 0
    QUALIFY row_number() OVER (PARTITION BY course_id, cmid ORDER BY seq DESC) = 1
),
activities AS (
    SELECT s.course_id, s.kind, s.cmid, m.instance, m.name
    FROM selection s JOIN modules m ON m.course_id = s.course_id AND m.cmid = s.cmid
    WHERE m.modname = s.kind
),
settings AS (
    SELECT * EXCLUDE (seq) FROM activity_settings
    WHERE instance IS NOT NULL AND instance <> 0
    QUALIFY row_number() OVER (PARTITION BY course_id, kind, instance ORDER BY seq DESC) = 1
),
roster AS (SELECT DISTINCT course_id, userid FROM enrolments),
quiz_current AS (
    SELECT * FROM quiz_attempt_log
    QUALIFY row_number() OVER (PARTITION BY attemptid ORDER BY fetched_at DESC) = 1
),
quiz_facts AS (
    SELECT a.course_id, a.cmid, q.quizid,
        coalesce(nullif(st.name, ''), a.name) AS quiz_name,
        'u_' || left(sha256('{salt}' || q.userid::VARCHAR), 12) AS anon_user,
        q.attemptid, q.attempt AS attempt_no, q.state,
        CASE WHEN q.timestart <> 0 THEN strftime(make_timestamp(q.timestart * 1000000), '%Y-%m-%d %H:%M:%S') END AS timestart,
        CASE WHEN q.timefinish <> 0 THEN strftime(make_timestamp(q.timefinish * 1000000), '%Y-%m-%d %H:%M:%S') END AS timefinish,
        q.timestart AS started_unix, q.timefinish AS finished_unix,
        q.timefinish - q.timestart AS duration_seconds,
        printf('%.3f', (q.timefinish - q.timestart)::DOUBLE / 60)::DOUBLE AS duration_minutes,
        q.sumgrades AS raw_score, st.sumgrades AS raw_max, st.grade AS scaled_max,
        CASE WHEN st.sumgrades <> 0 THEN printf('%.3f', q.sumgrades / st.sumgrades * 100)::DOUBLE END AS score_pct,
        CASE WHEN st.sumgrades <> 0 AND st.grade <> 0 THEN printf('%.3f', q.sumgrades / st.sumgrades * st.grade)::DOUBLE END AS scaled_grade,
        st.timeopen, st.timeclose, st.timelimit AS timelimit_seconds, st.attempts AS attempts_allowed
    FROM quiz_current q
    JOIN activities a ON a.kind = 'quiz' AND a.course_id = q.course_id AND a.instance = q.quizid
    LEFT JOIN settings st ON st.kind = 'quiz' AND st.course_id = q.course_id AND st.instance = q.quizid
    WHERE EXISTS (SELECT 1 FROM roster r WHERE r.course_id = q.course_id AND r.userid = q.userid)
),
grades_current AS (
    SELECT course_id, assignid, TRY_CAST(trim(userid) AS BIGINT) AS uid, grade FROM assign_grades
    WHERE regexp_full_match(trim(userid), '[+-]?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY course_id, assignid, TRY_CAST(trim(userid) AS BIGINT) ORDER BY seq DESC) = 1
),
subs AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(userid), '[+-]?[0-9]+') THEN TRY_CAST(trim(userid) AS BIGINT) END AS uid,
        CASE WHEN timemodified <> 0 THEN timemodified ELSE timecreated END AS sub_t
    FROM assign_submissions
),
assign_facts AS (
    SELECT a.course_id, a.cmid, s.assignid, a.name AS assign_name,
        'u_' || left(sha256('{salt}' || s.uid::VARCHAR), 12) AS anon_user,
        s.submissionid, s.status, s.sub_t AS submitted_unix,
        CASE WHEN s.sub_t <> 0 THEN strftime(make_timestamp(s.sub_t * 1000000), '%Y-%m-%d %H:%M:%S') END AS submitted_at,
        st.allowsubmissionsfromdate, st.duedate, st.cutoffdate,
        CASE WHEN s.sub_t <> 0 AND st.allowsubmissionsfromdate <> 0 THEN s.sub_t - st.allowsubmissionsfromdate END AS time_to_submit_seconds,
        CASE WHEN s.sub_t <> 0 AND st.allowsubmissionsfromdate <> 0
            THEN printf('%.3f', (s.sub_t - st.allowsubmissionsfromdate)::DOUBLE / 3600)::DOUBLE END AS time_to_submit_hours,
        g.grade
    FROM subs s
    JOIN activities a ON a.kind = 'assign' AND a.course_id = s.course_id AND a.instance = s.assignid
    LEFT JOIN settings st ON st.kind = 'assign' AND st.course_id = s.course_id AND st.instance = s.assignid
    LEFT JOIN grades_current g ON g.course_id = s.course_id AND g.assignid = s.assignid AND g.uid = s.uid AND s.uid <> 0
),
listed AS (
    SELECT a.course_id, a.kind, a.cmid, a.instance, st.name AS listing_name
    FROM activities a JOIN settings st ON st.kind = a.kind AND st.course_id = a.course_id AND st.instance = a.instance
),
h5p_results_current AS (
    SELECT course_id, h5pactivityid, coalesce(attemptid, id) AS rkey, score, maxscore FROM h5p_results
    QUALIFY row_number() OVER (PARTITION BY course_id, h5pactivityid, coalesce(attemptid, id) ORDER BY seq DESC) = 1
),
h5p_base AS (
    SELECT DISTINCT * FROM h5p_attempt_log
),
h5p_facts AS (
    SELECT l.course_id, l.cmid, h.h5pactivityid, l.listing_name AS h5p_name,
        'u_' || left(sha256('{salt}' || h.userid::VARCHAR), 12) AS anon_user,
        h.attemptid,
        CASE WHEN h.t0 <> 0 THEN strftime(make_timestamp(h.t0 * 1000000), '%Y-%m-%d %H:%M:%S') END AS timestart,
        CASE WHEN h.t1 <> 0 THEN strftime(make_timestamp(h.t1 * 1000000), '%Y-%m-%d %H:%M:%S') END AS timefinish,
        h.t0 AS started_unix, h.t1 AS finished_unix, h.t1 - h.t0 AS duration_seconds,
        r.score, r.maxscore,
        CASE WHEN r.maxscore <> 0 THEN printf('%.3f', r.score / r.maxscore * 100)::DOUBLE END AS score_pct
    FROM (SELECT *, CASE WHEN timecreated <> 0 THEN timecreated ELSE timestarted END AS t0,
                    CASE WHEN timemodified <> 0 THEN timemodified ELSE timefinished END AS t1 FROM h5p_base) h
    JOIN listed l ON l.kind = 'h5pactivity' AND l.course_id = h.course_id AND l.instance = h.h5pactivityid
    LEFT JOIN h5p_results_current r ON r.course_id = h.course_id AND r.h5pactivityid = h.h5pactivityid
        AND r.rkey IS NOT DISTINCT FROM h.attemptid
),
forum_base AS (
    SELECT DISTINCT * FROM forum_post_log
),
forum_facts AS (
    SELECT l.course_id, l.cmid, p.forumid, l.listing_name AS forum_name, p.discussionid, p.postid, p.parent AS parentid,
        'u_' || left(sha256('{salt}' || coalesce(p.userid, p.author.id)::VARCHAR), 12) AS anon_user,
        p.timecreated AS created_unix,
        CASE WHEN p.timecreated <> 0 THEN strftime(make_timestamp(p.timecreated * 1000000), '%Y-%m-%d %H:%M:%S') END AS created_at,
        p.subject
    FROM forum_base p
    JOIN listed l ON l.kind = 'forum' AND l.course_id = p.course_id AND l.instance = p.forumid
),
data_base AS (
    SELECT DISTINCT * FROM data_entries
),
data_facts AS (
    SELECT l.course_id, l.cmid, e.databaseid, l.listing_name AS database_name, e.entryid,
        'u_' || left(sha256('{salt}' || e.userid::VARCHAR), 12) AS anon_user,
        e.timecreated AS created_unix,
        CASE WHEN e.timecreated <> 0 THEN strftime(make_timestamp(e.timecreated * 1000000), '%Y-%m-%d %H:%M:%S') END AS created_at,
        CASE WHEN e.approved = 1 THEN true WHEN e.approved = 0 THEN false END AS approved
    FROM data_base e
    JOIN listed l ON l.kind = 'data' AND l.course_id = e.course_id AND l.instance = e.databaseid
),
all_facts AS (
    SELECT 'quiz' AS kind, course_id, cmid, anon_user, started_unix AS event_unix, score_pct AS quiz_score,
        NULL::BIGINT AS submitted_unix, NULL::BIGINT AS duedate FROM quiz_facts
    UNION ALL SELECT 'assign', course_id, cmid, anon_user, submitted_unix, NULL, submitted_unix, duedate FROM assign_facts
    UNION ALL SELECT 'h5pactivity', course_id, cmid, anon_user, started_unix, NULL, NULL, NULL FROM h5p_facts
    UNION ALL SELECT 'forum', course_id, cmid, anon_user, created_unix, NULL, NULL, NULL FROM forum_facts
    UNION ALL SELECT 'data', course_id, cmid, anon_user, created_unix, NULL, NULL, NULL FROM data_facts
),
quiz_summary AS (
    SELECT course_id, cmid,
        coalesce(min(nullif(quiz_name, '')), 'Unknown Quiz') AS quiz_name,
        count(*) AS attempts,
        count(DISTINCT anon_user) AS unique_students,
        count(score_pct) AS scored,
        count(*) FILTER (WHERE score_pct >= 50) AS passed,
        sum(score_pct::DECIMAL(32, 3))::DOUBLE / nullif(count(score_pct), 0) AS mean_raw,
        list_sort(list(score_pct) FILTER (WHERE score_pct IS NOT NULL)) AS sorted_scores,
        sum(duration_minutes::DECIMAL(32, 3))::DOUBLE / nullif(count(duration_minutes), 0) AS minutes_raw,
        count(*) FILTER (WHERE score_pct IS NOT NULL AND duration_minutes IS NOT NULL) AS pairs,
        regr_sxy(score_pct, duration_minutes) / nullif(sqrt(regr_sxx(score_pct, duration_minutes) * regr_syy(score_pct, duration_minutes)), 0) AS r_raw
    FROM quiz_facts GROUP BY course_id, cmid
),
quiz_numbers AS (
    SELECT *,
        round_even(mean_raw * 100, 0) / 100 AS mean_score_pct,
        round_even((0.5 * sorted_scores[(len(sorted_scores) + 1) // 2] + 0.5 * sorted_scores[len(sorted_scores) // 2 + 1]) * 100, 0) / 100 AS median_score_pct,
        printf('%.1f', 100.0::DOUBLE * passed / nullif(scored, 0))::DOUBLE AS pass_rate_pct,
        round_even(minutes_raw * 100, 0) / 100 AS mean_duration_min,
        round_even(mean_raw * 10, 0) / 10 AS m,
        printf('%.2f', r_raw)::DOUBLE AS r
    FROM quiz_summary
),
assign_summary AS (
    SELECT course_id, cmid,
        coalesce(min(nullif(assign_name, '')), 'Unknown Assignment') AS assign_name,
        count(*) AS submissions,
        count(DISTINCT anon_user) AS unique_students,
        sum(CASE WHEN TRY_CAST(grade AS DOUBLE) >= 0 THEN TRY_CAST(grade AS DECIMAL(30, 8)) END)::DOUBLE
            / nullif(count(CASE WHEN TRY_CAST(grade AS DOUBLE) >= 0 THEN 1 END), 0) AS mean_raw,
        list_sort(list(TRY_CAST(grade AS DOUBLE)) FILTER (WHERE TRY_CAST(grade AS DOUBLE) >= 0)) AS sorted_grades,
        count(*) FILTER (WHERE submitted_unix IS NOT NULL AND duedate > 0 AND submitted_unix <= duedate) AS n_ontime,
        count(*) FILTER (WHERE submitted_unix IS NOT NULL AND duedate > 0 AND submitted_unix > duedate) AS n_late
    FROM assign_facts GROUP BY course_id, cmid
),
assign_numbers AS (
    SELECT *,
        round_even(mean_raw * 10, 0) / 10 AS mean_grade,
        round_even((0.5 * sorted_grades[(len(sorted_grades) + 1) // 2] + 0.5 * sorted_grades[len(sorted_grades) // 2 + 1]) * 10, 0) / 10 AS median_grade,
        printf('%.1f', 100.0::DOUBLE * n_ontime / nullif(n_ontime + n_late, 0))::DOUBLE AS ontime_pct
    FROM assign_summary
),
h5p_numbers AS (
    SELECT course_id, cmid,
        coalesce(min(nullif(h5p_name, '')), 'Unknown H5P') AS h5p_name,
        count(*) FILTER (WHERE score_pct >= 50) AS passed,
        count(*) FILTER (WHERE score_pct < 50) AS failed,
        printf('%.1f', 100.0::DOUBLE * count(*) FILTER (WHERE score_pct >= 50) / nullif(count(score_pct), 0))::DOUBLE AS pass_rate_pct
    FROM h5p_facts GROUP BY course_id, cmid HAVING count(score_pct) > 0
),
forum_users AS (
    SELECT course_id, cmid, anon_user, count(*) AS n FROM forum_facts WHERE anon_user IS NOT NULL GROUP BY ALL
),
forum_numbers AS (
    SELECT u.course_id, u.cmid, f.forum_name, f.posts,
        count(*) FILTER (WHERE u.n >= 2) AS active_users,
        count(*) FILTER (WHERE u.n = 1) AS single_post_users,
        count(*) AS total_users,
        printf('%.1f', 100.0::DOUBLE * count(*) FILTER (WHERE u.n >= 2) / count(*))::DOUBLE AS active_pct
    FROM forum_users u
    JOIN (SELECT course_id, cmid, min(forum_name) AS forum_name, count(*) AS posts FROM forum_facts GROUP BY ALL) f
        ON f.course_id = u.course_id AND f.cmid = u.cmid
    GROUP BY u.course_id, u.cmid, f.forum_name, f.posts
),
data_numbers AS (
    SELECT course_id, cmid, coalesce(min(nullif(database_name, '')), 'Unknown Database') AS database_name, count(*) AS entries
    FROM data_facts GROUP BY course_id, cmid
)
