SELECT * FROM facility_table
