WITH checked AS (
  SELECT facility_id,
    CASE
      WHEN regexp_full_match(checked_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(checked_on, '%Y-%m-%d')::DATE
      WHEN regexp_full_match(checked_on, '[0-9]{8}') THEN try_strptime(checked_on, '%Y%m%d')::DATE
      WHEN regexp_full_match(checked_on, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN try_strptime(checked_on, '%Y.%m.%d')::DATE
    END AS d, equipment_id
  FROM equipment_table
)
SELECT f.facility_id, count(c.equipment_id) AS equipment_count, max(c.d) AS last_checked,
  count(c.equipment_id) FILTER (WHERE c.d IS NULL) AS unchecked_count
FROM facility_table f LEFT JOIN checked c ON c.facility_id = f.facility_id
GROUP BY f.facility_id
