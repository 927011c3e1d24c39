SELECT l.row_no, l.facility_id, l.lat, l.lng, h.address
FROM location_rows l
JOIN (SELECT * FROM geo_hits QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY hit_no, address) = 1) h
  ON h.lat = l.lat AND h.lng = l.lng
WHERE l.lat IS NOT NULL AND l.lng IS NOT NULL
