-- Location rows with complete coordinates, named by the geocoder's best address for them.
WITH complete AS (
    SELECT facility_id, lat, lng FROM location_rows WHERE lat IS NOT NULL AND lng IS NOT NULL
    UNION ALL
    SELECT facility_id, lat, lng FROM geocode_addresses
), named AS (
    SELECT lat, lng, address, row_number() OVER (PARTITION BY lat, lng ORDER BY hit_no, address) AS place FROM geo_hits
)
SELECT facility_id, nullif(address, '') AS address, lat, lng FROM complete JOIN named USING (lat, lng) WHERE place = 1
