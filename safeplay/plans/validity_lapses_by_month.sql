SELECT strftime(CASE WHEN regexp_full_match(l.valid_until, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(l.valid_until, '%Y-%m-%d')::DATE END, '%Y-%m') AS month,
       count(*) AS facility_count
FROM facility_table f JOIN latest_verdicts l ON l.facility_id = f.facility_id
GROUP BY 1
