SELECT delivery_id, feed, if(feed = 'employees', employees_file, attendances_file) AS file_name, status,
    (SELECT count(*) FROM all_lines l
     WHERE l.delivery_id = s.delivery_id AND l.feed = s.feed AND line_no > 0) AS data_lines,
    bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS delivery_valid
FROM file_statuses s JOIN deliveries USING (delivery_id)
