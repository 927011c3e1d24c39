SELECT f.facility_id, nullif(f.facility_code, '') AS facility_code, nullif(f.name, '') AS name,
       nullif(f.ownership, '') AS ownership, nullif(f.setting, '') AS setting,
       nullif(f.place_code, '') AS place_code, nullif(f.mandate, '') AS mandate,
       nullif(f.operation_code, '') AS operation_code, nullif(l.address, '') AS address, l.lat, l.lng
FROM staged_facilities f JOIN location_rows l ON l.facility_id = f.facility_id
WHERE l.lat IS NOT NULL
