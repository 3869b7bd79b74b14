WITH counted AS (
    SELECT delivery_id,
        CASE WHEN delivery_id IN (
                 SELECT delivery_id FROM all_lines JOIN layouts USING (feed)
                 WHERE line_no = 0 AND line_text <> header) THEN 'refused'
             WHEN delivery_id IN (SELECT delivery_id FROM valid_deliveries) THEN 'admitted'
             ELSE 'waiting' END AS status,
        line_count
    FROM (SELECT delivery_id, count(*) AS line_count FROM attendance_feed WHERE line_no > 0 GROUP BY ALL)
)
SELECT *, if(status = 'admitted', line_count, 0) AS admitted_lines,
    if(status = 'refused', line_count, 0) AS refused_lines, if(status = 'waiting', line_count, 0) AS held_lines
FROM counted
