SELECT (CASE WHEN regexp_full_match(code1, '[0-9]+') THEN coalesce(nullif(ltrim(code1, '0'), ''), '0') ELSE code1 END)
       || '-' ||
       (CASE WHEN regexp_full_match(code2, '[0-9]+') THEN coalesce(nullif(ltrim(code2, '0'), ''), '0') ELSE code2 END)
       AS facility_code,
       min(facility_id) AS facility_id, count(DISTINCT facility_id) AS serial_count
FROM dedup_first_seen
WHERE code1 IS NOT NULL AND code2 IS NOT NULL
GROUP BY 1
