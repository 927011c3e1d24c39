SELECT facility_id, request_no, verdict_date, passed, review_flag FROM latest_verdicts
