-- uses shared
, vals AS (SELECT course_id, cmid, TRY_CAST(grade AS DOUBLE) AS v FROM assign_facts WHERE TRY_CAST(grade AS DOUBLE) >= 0), b AS (
    SELECT course_id, cmid,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals GROUP BY ALL
), bw AS (SELECT *, (hi - lo) / 10::DOUBLE AS w FROM b),
binned AS (
    SELECT v.course_id, v.cmid,
        (SELECT count(*) FROM range(1, 10) t(i) WHERE v.v >= bw.lo + i * bw.w)::INTEGER AS bin
    FROM vals v JOIN bw ON bw.course_id = v.course_id AND bw.cmid = v.cmid
), counts AS (SELECT course_id, cmid, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT bw.course_id, bw.cmid, t.bin::INTEGER AS bin, bw.lo + t.bin * bw.w AS bin_lo,
    CASE WHEN t.bin = 9 THEN bw.hi ELSE bw.lo + (t.bin + 1) * bw.w END AS bin_hi,
    coalesce(c.n, 0) AS n
FROM bw CROSS JOIN range(10) t(bin)
LEFT JOIN counts c ON c.course_id = bw.course_id AND c.cmid = bw.cmid AND c.bin = t.bin
