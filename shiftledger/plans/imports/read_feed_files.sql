SELECT feed, delivery_id,
    row_number() OVER (PARTITION BY feed, delivery_id ORDER BY line_no) AS line_position, line_text
FROM all_lines SEMI JOIN (SELECT * FROM all_lines WHERE line_no = 0) USING (feed, delivery_id)
WHERE line_no > 0
