WITH admissions AS (
    SELECT delivery_id,
        CASE WHEN delivery_id IN (
                 SELECT delivery_id FROM all_lines JOIN layouts USING (feed)
                 WHERE line_no = 0 AND line_text <> header) THEN 'refused'
             WHEN delivery_id IN (SELECT delivery_id FROM valid_deliveries) THEN 'admitted'
             ELSE 'waiting' END AS status
    FROM (SELECT delivery_id FROM deliveries UNION SELECT delivery_id FROM all_lines)
)
SELECT delivery_id, feed, status,
    count(line_no) FILTER (status = 'admitted' AND reason IS NULL) AS accepted_lines,
    count(reason) AS rejected_lines,
    count(line_no) FILTER (status = 'refused') AS refused_lines,
    count(line_no) FILTER (status = 'waiting') AS held_lines
FROM admissions
JOIN layouts ON true
LEFT JOIN (SELECT * FROM all_lines WHERE line_no > 0) USING (delivery_id, feed)
LEFT JOIN checked_lines USING (delivery_id, feed, line_no)
GROUP BY delivery_id, feed, status
