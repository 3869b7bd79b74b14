WITH aliases AS (
    SELECT employee_id,
        printf('HZ%06X', row_number() OVER (ORDER BY sha256('test-copy-1|' || employee_id))) AS new_id
    FROM (FROM stored_keys UNION SELECT employee_id FROM checked_lines WHERE reason IS NULL)
),
masked_lines AS (
    SELECT feed, delivery_id, line_no,
        array_to_string([new_id, ''] || if(
            feed = 'employees',
            [if(x = '', '', sha256('test-copy-1|' || replace(x, chr(9), ','))[:12]) FOR x IN f[3:4]] || f[5:5],
            f[3:14]), ',') AS masked_text
    FROM checked_lines JOIN aliases USING (employee_id)
    WHERE reason IS NULL
),
all_rows AS (
    SELECT 'employees' AS table_name, * FROM employees
    UNION ALL BY NAME SELECT 'attendances' AS table_name, * FROM attendances
    UNION ALL BY NAME SELECT 'work_schedules' AS table_name, * FROM work_schedules
    UNION ALL BY NAME SELECT 'timecards' AS table_name, * FROM timecards
    UNION ALL BY NAME
    SELECT if(feed = 'employees', 'employee_feed', 'attendance_feed') AS table_name, delivery_id, line_no,
        CASE WHEN line_no = 0 AND delivery_id IN (SELECT delivery_id FROM valid_deliveries) THEN line_text
             ELSE coalesce(masked_text, '') END AS line_text
    FROM all_lines LEFT JOIN masked_lines USING (feed, delivery_id, line_no)
)
SELECT table_name, new_id AS employee_id, attendance_date, delivery_id, line_no, line_text,
    if(family_name = '', '', sha256('test-copy-1|' || family_name)[:12]) AS family_name,
    if(given_name = '', '', sha256('test-copy-1|' || given_name)[:12]) AS given_name,
    is_valid, attendance_type_code, working_minutes, absence_minutes, over_time_minutes,
    midnight_working_minutes, over_60_over_time_minutes, scheduled_start_time, scheduled_end_time,
    breaking_minutes, start_time, end_time, creation_date, last_update_date
FROM all_rows LEFT JOIN aliases USING (employee_id)
