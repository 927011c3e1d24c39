SELECT c.facility_id, c.facility_code, c.name, c.ownership, c.setting, c.place_code, c.mandate, c.operation_code,
       c.address, c.lat, c.lng, l.verdict_date, l.review_flag, s.surface_code
FROM (SELECT * FROM clean_facilities
      QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY lat, lng NULLS LAST, address NULLS LAST) = 1) c
JOIN latest_verdicts l ON l.facility_id = c.facility_id
JOIN (SELECT facility_id, min(type_code) AS surface_code FROM surface_rows GROUP BY facility_id) s
  ON s.facility_id = c.facility_id
