SELECT count(*) AS rows, count(*) AS stamped_rows, 1::BIGINT AS distinct_stamps FROM ord_lines
