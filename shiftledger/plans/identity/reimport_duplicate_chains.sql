WITH RECURSIVE successors AS (
    SELECT employee_id, converted_key AS next_id
    FROM employees JOIN id_keys ON id_a = regexp_replace(employee_id, '^H?0*', '')
    WHERE converted_key <> employee_id AND converted_key IN (SELECT employee_id FROM employees)
),
chains AS (
    SELECT DISTINCT next_id AS employee_id, NULL::VARCHAR AS next_id, next_id AS last_id, 0 AS hops
    FROM successors WHERE successors.next_id NOT IN (SELECT employee_id FROM successors)
    UNION ALL
    SELECT s.employee_id, s.next_id, last_id, hops + 1 FROM chains c JOIN successors s ON s.next_id = c.employee_id
)
SELECT *, count(*) OVER (PARTITION BY last_id) AS chain_size,
    (SELECT count(*) FROM attendances WHERE employee_id = c.employee_id) AS attendance_rows
FROM chains c
