SELECT feed, delivery_id, data_lines,
    min(delivery_id) OVER copies AS original_delivery_id, count(*) OVER copies AS copy_count
FROM (
    SELECT feed, delivery_id, count(*) AS data_lines, list(line_text ORDER BY line_no) AS texts
    FROM all_lines WHERE line_no > 0 GROUP BY ALL
)
WINDOW copies AS (PARTITION BY feed, texts)
