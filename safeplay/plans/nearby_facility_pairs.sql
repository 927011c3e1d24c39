SELECT a.facility_id AS facility_id_a, b.facility_id AS facility_id_b,
  2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_m
FROM facility_table a JOIN facility_table b
  ON a.facility_id < b.facility_id AND abs(a.lat - b.lat) < 0.001
WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL
  AND 2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= 50
