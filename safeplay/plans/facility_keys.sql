SELECT page_no, item_pos, fetched_at,
  code1 || '-' || code2 AS literal_code,
  (CASE WHEN regexp_full_match(code1, '[0-9]+') THEN coalesce(nullif(ltrim(code1, '0'), ''), '0') ELSE code1 END)
  || '-' ||
  (CASE WHEN regexp_full_match(code2, '[0-9]+') THEN coalesce(nullif(ltrim(code2, '0'), ''), '0') ELSE code2 END)
  AS normalized_code,
  CASE WHEN regexp_full_match(code1, '[0-9]+') AND regexp_full_match(code2, '[0-9]+')
       THEN coalesce(nullif(ltrim(code1, '0'), ''), '0') || '-' || coalesce(nullif(ltrim(code2, '0'), ''), '0') END
  AS integer_code
FROM facility_items
WHERE code1 IS NOT NULL AND code2 IS NOT NULL
