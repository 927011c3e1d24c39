SELECT l.row_no, l.facility_id, l.address, h.lat, h.lng
FROM location_rows l
JOIN (SELECT * FROM geo_hits QUALIFY row_number() OVER (PARTITION BY address ORDER BY hit_no, lat, lng) = 1) h
  ON h.address = l.address
WHERE l.address IS NOT NULL AND (l.lat IS NULL OR l.lng IS NULL)
