-- Verdicts once per arrival position, with a request number and a real verdict date.
WITH rows AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(verdict_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(verdict_date, '%Y-%m-%d')::DATE
      WHEN regexp_full_match(verdict_date, '[0-9]{8}') THEN try_strptime(verdict_date, '%Y%m%d')::DATE
      WHEN regexp_full_match(verdict_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN try_strptime(verdict_date, '%Y.%m.%d')::DATE
    END AS verdict
  FROM (SELECT DISTINCT * FROM inspection_items) i
  WHERE request_no IS NOT NULL AND verdict_date IS NOT NULL AND verdict_date <> ''
)
SELECT nullif(request_no, '') AS request_no,
  CASE WHEN regexp_full_match(facility_id, '[0-9]+') THEN try_cast(facility_id AS BIGINT) END AS facility_id,
  nullif(test_type, '') AS test_type, nullif(installed_on, '') AS installed_on,
  nullif(valid_until, '') AS valid_until, nullif(passed, '') AS passed, nullif(tested_on, '') AS tested_on,
  nullif(agency_code, '') AS agency_code, verdict AS verdict_date, nullif(review_flag, '') AS review_flag,
  fetched_at, page_no, item_pos
FROM rows WHERE verdict IS NOT NULL
