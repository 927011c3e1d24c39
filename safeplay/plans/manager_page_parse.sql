SELECT pull_id, page_no, item_pos, manager_id, facility_id, manager_type, started_on, ended_on FROM manager_items
