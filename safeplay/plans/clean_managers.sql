SELECT try_cast(manager_id AS BIGINT) AS manager_id, try_cast(facility_id AS BIGINT) AS facility_id,
       nullif(manager_type, '') AS manager_type, nullif(started_on, '') AS started_on, nullif(ended_on, '') AS ended_on
FROM manager_items
WHERE coalesce(regexp_full_match(manager_id, '[0-9]+'), false)
  AND coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
