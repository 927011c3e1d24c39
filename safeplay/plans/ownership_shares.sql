SELECT region,
  CASE WHEN private_count + public_count > 0
       THEN round_even(private_count::DOUBLE / (private_count + public_count)::DOUBLE * 100.0::DOUBLE, 0)::BIGINT END AS private_pct,
  CASE WHEN private_count + public_count > 0
       THEN round_even(public_count::DOUBLE / (private_count + public_count)::DOUBLE * 100.0::DOUBLE, 0)::BIGINT END AS public_pct
FROM category_counts
