WITH listed AS (SELECT delivery_id, employee_id, arg_max(v, load_no) AS v FROM employee_lines GROUP BY ALL),
steps AS (
    SELECT delivery_id AS newer, lag(delivery_id) OVER (ORDER BY min(load_no)) AS older
    FROM employee_lines GROUP BY delivery_id QUALIFY older IS NOT NULL
)
SELECT newer AS delivery_id, n.employee_id, older AS previous_delivery_id,
    if(o.employee_id IS NULL, 'added', 'changed') AS difference, unnest(n.v)
FROM steps
JOIN listed n ON n.delivery_id = newer
LEFT JOIN listed o ON o.delivery_id = older AND o.employee_id = n.employee_id
WHERE n.v IS DISTINCT FROM o.v
UNION ALL
SELECT newer, o.employee_id, older, 'dropped', unnest(o.v)
FROM steps
JOIN listed o ON o.delivery_id = older
ANTI JOIN listed n ON n.delivery_id = newer AND n.employee_id = o.employee_id
