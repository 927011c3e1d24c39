SELECT strftime(d, '%Y-%m') AS month, cause_code, count(*) AS accident_count
FROM (SELECT cause_code,
        CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(accident_date, '%Y-%m-%d')::DATE END AS d
      FROM accident_table)
WHERE d IS NOT NULL
GROUP BY 1, 2
