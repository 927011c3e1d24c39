SELECT c.facility_id, c.facility_code, c.name, c.ownership, c.setting, c.place_code, c.mandate, c.operation_code,
       c.address, c.lat::FLOAT::DOUBLE AS lat, c.lng::FLOAT::DOUBLE AS lng, v.verdict_date, v.review_flag,
       s.surface_code
FROM (SELECT * FROM clean_facilities_literal
      QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY lat, lng NULLS LAST, address NULLS LAST) = 1) c
JOIN (SELECT facility_id, max(verdict_date) AS verdict_date, min(review_flag) AS review_flag
      FROM staged_inspections WHERE facility_id IS NOT NULL GROUP BY facility_id) v ON v.facility_id = c.facility_id
JOIN (SELECT facility_id, min(type_code) AS surface_code FROM surface_rows GROUP BY facility_id) s
  ON s.facility_id = c.facility_id
