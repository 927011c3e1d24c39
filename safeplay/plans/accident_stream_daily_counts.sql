WITH valid AS (
  SELECT try_cast(accident_id AS BIGINT) AS id, try_strptime(accident_date, '%Y-%m-%d')::DATE AS accident_date,
         cause_code, fetched_at, page_no, item_pos
  FROM accident_items
  WHERE coalesce(regexp_full_match(accident_id, '[0-9]+'), false)
    AND regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL
), firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_no, item_pos) = 1
), first_pull AS (SELECT min(fetched_at)::DATE AS d FROM accident_items)
SELECT accident_date, cause_code,
  count(*) FILTER (WHERE fetched_at::DATE = (SELECT d FROM first_pull)) AS backlog_count,
  count(*) FILTER (WHERE fetched_at::DATE <> (SELECT d FROM first_pull)
                   AND date_diff('day', accident_date, fetched_at::DATE) <= 7) AS on_time_count,
  count(*) FILTER (WHERE fetched_at::DATE <> (SELECT d FROM first_pull)
                   AND date_diff('day', accident_date, fetched_at::DATE) > 7) AS late_count
FROM firsts GROUP BY accident_date, cause_code
