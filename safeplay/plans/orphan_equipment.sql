SELECT facility_id, count(*) AS equipment_rows FROM staged_equipment
WHERE facility_id NOT IN (
  SELECT try_cast(facility_id AS BIGINT) FROM facility_items
  WHERE coalesce(regexp_full_match(facility_id, '[0-9]+'), false) AND try_cast(facility_id AS BIGINT) IS NOT NULL)
GROUP BY facility_id
