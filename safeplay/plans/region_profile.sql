SELECT s.region, s.private_pct, s.public_pct, c.mandatory_count, c.non_mandatory_count, c.outdoor_count, c.indoor_count,
  max(p.place_name) FILTER (WHERE p.rank = 1) AS place_1_name,
  max(p.place_name) FILTER (WHERE p.rank = 2) AS place_2_name,
  max(p.place_name) FILTER (WHERE p.rank = 3) AS place_3_name,
  max(p.place_name) FILTER (WHERE p.rank = 4) AS place_4_name,
  max(p.place_name) FILTER (WHERE p.rank = 5) AS place_5_name,
  max(p.facility_count) FILTER (WHERE p.rank = 1) AS place_1_count,
  max(p.facility_count) FILTER (WHERE p.rank = 2) AS place_2_count,
  max(p.facility_count) FILTER (WHERE p.rank = 3) AS place_3_count,
  max(p.facility_count) FILTER (WHERE p.rank = 4) AS place_4_count,
  max(p.facility_count) FILTER (WHERE p.rank = 5) AS place_5_count,
  (SELECT surface_name FROM surface_mix m WHERE m.region = s.region AND m.rank = 1) AS surface_1_name,
  (SELECT surface_name FROM surface_mix m WHERE m.region = s.region AND m.rank = 2) AS surface_2_name,
  (SELECT surface_name FROM surface_mix m WHERE m.region = s.region AND m.rank = 3) AS surface_3_name,
  (SELECT surface_name FROM surface_mix m WHERE m.region = s.region AND m.rank = 4) AS surface_4_name,
  (SELECT facility_count FROM surface_mix m WHERE m.region = s.region AND m.rank = 1) AS surface_1_count,
  (SELECT facility_count FROM surface_mix m WHERE m.region = s.region AND m.rank = 2) AS surface_2_count,
  (SELECT facility_count FROM surface_mix m WHERE m.region = s.region AND m.rank = 3) AS surface_3_count,
  (SELECT facility_count FROM surface_mix m WHERE m.region = s.region AND m.rank = 4) AS surface_4_count
FROM ownership_shares s
JOIN category_counts c ON c.region = s.region
LEFT JOIN top_places p ON p.region = s.region
GROUP BY ALL
