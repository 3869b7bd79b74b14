WITH states AS (
    SELECT employee_id, {'family_name': family_name, 'given_name': given_name, 'is_valid': is_valid} AS v, 0 AS load_no,
        NULL::TIMESTAMP AS received_at
    FROM employees
    UNION ALL
    SELECT employee_id, arg_max(v, load_no), max(load_no), received_at
    FROM employee_lines GROUP BY employee_id, delivery_id, received_at
),
versions AS (
    SELECT * FROM states QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY employee_id ORDER BY load_no)
)
SELECT employee_id, row_number() OVER person::INT AS version_no, v.family_name, v.given_name, v.is_valid,
    received_at AS valid_from, lead(received_at) OVER person AS valid_to,
    lead(load_no) OVER person IS NULL AS is_current
FROM versions
WINDOW person AS (PARTITION BY employee_id ORDER BY load_no)
