SELECT facility_id, region FROM facility_regions
