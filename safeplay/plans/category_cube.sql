SELECT grouping(region, ownership, setting, mandate)::INTEGER AS grouping_id, region, ownership, setting, mandate,
       count(*) AS facility_count
FROM facility_regions
GROUP BY CUBE (region, ownership, setting, mandate)
