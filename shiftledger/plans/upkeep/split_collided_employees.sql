WITH sent AS (
    SELECT *, if(regexp_full_match(f[1], ' *[0-9]+ *'), TRY_CAST(f[1] AS HUGEINT), NULL) AS sender
    FROM (
        SELECT 'employees' AS table_name, * EXCLUDE (v) FROM employee_lines
        UNION ALL BY NAME SELECT 'attendances' AS table_name, * EXCLUDE (v) FROM attendance_lines
    )
),
movers AS (
    SELECT *, row_number() OVER (ORDER BY employee_id, sender) AS place
    FROM (
        SELECT DISTINCT employee_id, sender FROM sent
        QUALIFY sender > min(sender) OVER (PARTITION BY employee_id)
    )
    WHERE sender::VARCHAR <> regexp_replace(employee_id, '^H0*', '')
),
taken AS (FROM stored_keys UNION SELECT employee_id FROM sent),
free_keys AS (
    SELECT new_id, row_number() OVER (ORDER BY new_id) AS place
    FROM (
        SELECT 'H' || six || (100 - list_sum([
            if(i % 2 = 0, six[i], translate(six[i], '0123456789', '0246813579'))::INT
            FOR i IN [1, 2, 3, 4, 5, 6]])) % 10 AS new_id
        FROM (
            SELECT printf('%06d', range) AS six FROM range(1, 1000000)
            WHERE range <= (SELECT count(*) FROM movers) + (SELECT count(*) FROM taken)
        )
    )
    WHERE new_id NOT IN (FROM taken)
),
moves AS (SELECT employee_id, sender, new_id FROM movers JOIN free_keys USING (place)),
contenders AS (
    SELECT *, load_no < max(load_no) OVER (PARTITION BY table_name, employee_id, attendance_date) AS recovered
    FROM (
        FROM sent
        UNION ALL BY NAME SELECT 'employees' AS table_name, 0 AS load_no, * FROM employees
        UNION ALL BY NAME SELECT 'attendances' AS table_name, 0 AS load_no, * FROM attendances
    )
    LEFT JOIN moves USING (employee_id, sender)
    WHERE employee_id IN (SELECT employee_id FROM moves)
)
SELECT table_name, coalesce(new_id, c.employee_id) AS employee_id, attendance_date,
    if(new_id IS NULL, NULL, c.employee_id) AS old_id, if(new_id IS NULL, NULL, sender::VARCHAR) AS source_number,
    family_name, given_name, is_valid, attendance_type_code, working_minutes, absence_minutes,
    over_time_minutes, midnight_working_minutes, over_60_over_time_minutes, recovered
FROM contenders c
QUALIFY load_no = max(load_no) OVER (PARTITION BY table_name, c.employee_id, new_id, attendance_date)
