WITH matched AS (
  SELECT f.facility_id,
    CASE WHEN regexp_full_match(a.accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(a.accident_date, '%Y-%m-%d')::DATE END AS d
  FROM accident_table a JOIN facility_table f ON f.facility_code = a.facility_code
), close_pairs AS (
  SELECT DISTINCT x.facility_id
  FROM (SELECT facility_id, d, row_number() OVER () AS i FROM matched WHERE d IS NOT NULL) x
  JOIN (SELECT facility_id, d, row_number() OVER () AS i FROM matched WHERE d IS NOT NULL) y
    ON x.facility_id = y.facility_id AND x.i < y.i AND abs(date_diff('day', x.d, y.d)) <= 365
)
SELECT m.facility_id, count(*) AS accident_count, min(m.d) AS first_date, max(m.d) AS last_date
FROM matched m JOIN close_pairs USING (facility_id)
GROUP BY m.facility_id
