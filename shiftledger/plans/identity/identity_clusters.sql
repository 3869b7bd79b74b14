WITH RECURSIVE links AS (
    SELECT employee_id AS a, trim(f[2], ' ') AS b FROM checked_lines
    WHERE reason IS NULL AND b LIKE 'H%' AND a <> b AND a NOT IN ('H', 'H0000000') AND b NOT IN ('H', 'H0000000')
),
arcs AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
paths(origin, node, hops) USING KEY (origin, node) AS (
    SELECT DISTINCT a, a, 0 FROM arcs
    UNION ALL
    SELECT DISTINCT p.origin, b, p.hops + 1
    FROM paths p JOIN arcs ON a = p.node
    ANTI JOIN recurring.paths seen ON seen.origin = p.origin AND seen.node = b
)
SELECT origin AS employee_id, min(node) AS cluster_id, count(*) AS cluster_size,
    count(*) FILTER (hops = 1) AS link_count, arg_min(hops, node) AS distance
FROM paths
GROUP BY ALL
