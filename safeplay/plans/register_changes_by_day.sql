SELECT valid_from::DATE AS day, count(*) FILTER (WHERE version_no = 1) AS new_count,
       count(*) FILTER (WHERE version_no > 1) AS changed_count
FROM facility_change_history GROUP BY 1
