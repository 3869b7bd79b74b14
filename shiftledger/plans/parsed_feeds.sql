WITH
-- Views that the jobs' statements share: the feeds as the import reads them, the tables as it
-- leaves them, and the tables as the export writes them.
layouts(feed, field_count, header) AS (
    VALUES
        ('employees', 5, '社員ID_A,社員ID_B,姓,名,有効フラグ'),
        ('attendances', 14, '社員ID_A,社員ID_B,日付,勤務種別コード,出勤予定時刻,退勤予定時刻,出勤時刻,退勤時刻,稼働時間（分）,休憩時間（分）,遅刻・早退・欠勤時間（分）,時間外時間（分）,深夜稼働時間（分）,60時間超時間外時間（分）')
),
all_lines AS (
    SELECT feed, delivery_id, line_no, rtrim(coalesce(line_text, ''), chr(13) || chr(10)) AS line_text
    FROM (
        SELECT 'employees' AS feed, * FROM employee_feed
        UNION ALL
        SELECT 'attendances', * FROM attendance_feed
    )
),
file_statuses AS (
    SELECT d.delivery_id, l.feed,
        CASE WHEN h.line_text IS NULL THEN 'missing'
             WHEN h.line_text = l.header THEN 'ok'
             WHEN h.line_text IN (SELECT header FROM layouts) THEN 'other_layout'
             ELSE 'wrong_header' END AS status
    FROM deliveries d
    JOIN layouts l ON true
    LEFT JOIN all_lines h ON h.delivery_id = d.delivery_id AND h.feed = l.feed AND h.line_no = 0
),
valid_deliveries AS (
    SELECT * FROM deliveries
    WHERE delivery_id NOT IN (SELECT delivery_id FROM file_statuses WHERE status <> 'ok')
),
split_lines AS (
    SELECT feed, field_count, delivery_id, extracted_at, received_at, line_no, line_text,
        row_number() OVER (ORDER BY received_at, delivery_id, line_no) AS load_no,
        string_split(line_text, ',') AS f
    FROM all_lines JOIN valid_deliveries USING (delivery_id) JOIN layouts USING (feed)
    WHERE line_no > 0
),
stored_keys AS (
    SELECT employee_id FROM employees UNION SELECT employee_id FROM attendances
    UNION SELECT employee_id FROM work_schedules UNION SELECT employee_id FROM timecards
),
-- The key of every ID that a statement may want to convert.
id_keys AS (
    SELECT id_a,
        CASE WHEN t = '' THEN 'H'
             WHEN t LIKE 'H%' AND strlen(t) <= 8 THEN t
             WHEN regexp_full_match(t, '[0-9]{1,20}') THEN 'H' || lpad(t, 6, '0') || (100 - list_sum([
                 TRY_CAST(CASE WHEN i % 2 = 0 THEN lpad(t, 6, '0')[i]
                               ELSE translate(lpad(t, 6, '0')[i], '0123456789', '0246813579') END AS INT)
                 FOR i IN [1, 2, 3, 4, 5, 6]])) % 10
        END AS converted_key
    FROM (
        SELECT id_a, trim(id_a, ' ') AS t
        FROM (
            SELECT split_part(line_text, ',', 1) AS id_a FROM all_lines
            UNION SELECT regexp_replace(employee_id, '^H?0*', '') FROM employees
            UNION SELECT employee_id[2:7] FROM stored_keys
        )
    )
),
typed_lines AS (
    SELECT s.*, converted_key AS employee_id,
        [CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              THEN TRY_CAST(round(TRY_CAST(x AS DOUBLE)) AS INT) END FOR x IN f[1:field_count]] AS n,
        CASE WHEN trim(f[3], ' ') LIKE '0000%' THEN NULL
             WHEN regexp_full_match(f[3], ' *[0-9]{8} *')
                 THEN try_strptime(trim(f[3], ' '), '%Y%m%d')
             WHEN regexp_full_match(f[3], ' *[0-9]{4}([-/.][0-9]{1,2}){2} *')
                 THEN try_strptime(translate(trim(f[3], ' '), '/.', '--'), '%Y-%m-%d')
        END::DATE AS attendance_date
    FROM split_lines s JOIN id_keys ON id_a = f[1]
),
checked_lines AS (
    SELECT *,
        CASE WHEN len(f) < field_count THEN 'SHORT_ROW'
             WHEN strlen(f[2]) > 8 OR list_max([strlen(x) FOR x IN f[1:field_count]]) > 1024 THEN 'FIELD_TOO_LONG'
             WHEN feed = 'attendances' AND attendance_date IS NULL THEN 'BAD_DATE'
             WHEN len([i FOR i IN if(feed = 'employees', [5], [9, 10, 11, 12, 13, 14])
                       IF f[i] <> '' AND n[i] IS NULL]) > 0 THEN 'BAD_NUMBER'
             WHEN feed = 'attendances' AND f[1] = '' THEN 'MISSING_ID'
             WHEN employee_id IS NULL THEN 'BAD_ID'
        END AS reason,
        [lpad(floor(m / 60)::BIGINT::VARCHAR, 2, '0') || ':' || lpad((m % 60)::VARCHAR, 2, '0')
         FOR m IN n[5:8]] AS clock
    FROM typed_lines
),
employee_lines AS (
    SELECT delivery_id, received_at, line_no, load_no, f, employee_id,
        nullif(replace(f[3], chr(9), ','), '') AS family_name,
        nullif(replace(f[4], chr(9), ','), '') AS given_name,
        n[5] AS is_valid,
        {'family_name': family_name, 'given_name': given_name, 'is_valid': is_valid} AS v
    FROM checked_lines WHERE feed = 'employees' AND reason IS NULL
),
attendance_lines AS (
    SELECT delivery_id, extracted_at, received_at, line_no, load_no, line_text, f, n, clock,
        employee_id, attendance_date, nullif(f[4], '') AS attendance_type_code,
        clock[1] AS scheduled_start_time, clock[2] AS scheduled_end_time,
        clock[3] AS start_time, clock[4] AS end_time,
        coalesce(n[9], 0) AS working_minutes, coalesce(n[10], 0) AS breaking_minutes,
        coalesce(n[11], 0) AS absence_minutes, coalesce(n[12], 0) AS over_time_minutes,
        coalesce(n[13], 0) AS midnight_working_minutes, coalesce(n[14], 0) AS over_60_over_time_minutes,
        {
            'attendance_type_code': attendance_type_code, 'working_minutes': working_minutes,
            'absence_minutes': absence_minutes, 'over_time_minutes': over_time_minutes,
            'midnight_working_minutes': midnight_working_minutes, 'over_60_over_time_minutes': over_60_over_time_minutes} AS v
    FROM checked_lines WHERE feed = 'attendances' AND reason IS NULL
),
stored_attendances AS (
    SELECT *, date_trunc('month', attendance_date)::DATE AS month_start,
        {
            'attendance_type_code': attendance_type_code, 'working_minutes': working_minutes,
            'absence_minutes': absence_minutes, 'over_time_minutes': over_time_minutes,
            'midnight_working_minutes': midnight_working_minutes, 'over_60_over_time_minutes': over_60_over_time_minutes} AS v
    FROM attendances
),
last_employee_lines AS (
    SELECT *, min(received_at) OVER person AS first_received_at FROM employee_lines
    WINDOW person AS (PARTITION BY employee_id) QUALIFY load_no = max(load_no) OVER person
),
last_attendance_lines AS (
    SELECT *, min(received_at) OVER one_day AS first_received_at FROM attendance_lines
    WINDOW one_day AS (PARTITION BY employee_id, attendance_date) QUALIFY load_no = max(load_no) OVER one_day
),
imported_employees AS (
    SELECT employee_id, unnest(l.v), if(s.employee_id IS NULL, first_received_at, creation_date) AS creation_date,
        received_at AS last_update_date,
        CASE WHEN s.employee_id IS NULL THEN 'inserted'
             WHEN l.v IS DISTINCT FROM {
                 'family_name': s.family_name, 'given_name': s.given_name,
                 'is_valid': s.is_valid} THEN 'changed'
             ELSE 'unchanged' END AS merge_result
    FROM last_employee_lines l LEFT JOIN employees s USING (employee_id)
    UNION ALL
    SELECT *, 'untouched' FROM employees ANTI JOIN last_employee_lines USING (employee_id)
),
imported_attendances AS (
    SELECT employee_id, attendance_date, unnest(l.v),
        if(s.employee_id IS NULL, first_received_at, creation_date) AS creation_date,
        received_at AS last_update_date,
        CASE WHEN s.employee_id IS NULL THEN 'inserted'
             WHEN l.v IS DISTINCT FROM s.v THEN 'changed' ELSE 'unchanged' END AS merge_result
    FROM last_attendance_lines l LEFT JOIN stored_attendances s USING (employee_id, attendance_date)
    UNION ALL
    SELECT *, 'untouched' FROM attendances ANTI JOIN last_attendance_lines USING (employee_id, attendance_date)
),
-- Schedules and timecards with their times in minutes, null where unreadable.
shifts AS (
    SELECT kind, employee_id, attendance_date, m[1] AS start_minute, m[2] AS end_minute
    FROM (
        SELECT *, [CASE WHEN regexp_full_match(t, '[0-9]{2}:[0-5][0-9]')
                        THEN TRY_CAST(t[1:2] AS INT) * 60 + TRY_CAST(t[4:5] AS INT) END FOR t IN times] AS m
        FROM (
            SELECT 'planned' AS kind, employee_id, attendance_date,
                [scheduled_start_time, scheduled_end_time] AS times
            FROM work_schedules
            UNION ALL
            SELECT 'clocked', employee_id, attendance_date, [start_time, end_time] FROM timecards
        )
    )
),
planned AS (SELECT * FROM shifts WHERE kind = 'planned'),
clocked AS (SELECT * FROM shifts WHERE kind = 'clocked'),
-- The fields of export lines, before and after the import.
employee_exports AS (
    SELECT state, employee_id, last_update_date AS changed_at,
        [coalesce(x, '') FOR x IN [regexp_replace(employee_id, '^H?0*', ''), employee_id,
            replace(family_name, ',', chr(9)), replace(given_name, ',', chr(9)), is_valid::VARCHAR]] AS fields
    FROM (
        SELECT 'stored' AS state, * FROM employees
        UNION ALL BY NAME SELECT 'imported' AS state, * FROM imported_employees
    )
),
attendance_exports AS (
    SELECT state, employee_id, attendance_date,
        greatest(a.last_update_date, w.last_update_date, t.last_update_date) AS changed_at,
        [coalesce(x, '') FOR x IN [regexp_replace(employee_id, '^H?0*', ''), employee_id,
            strftime(attendance_date, '%Y/%m/%d'), attendance_type_code, scheduled_start_time,
            scheduled_end_time, start_time, end_time, working_minutes::VARCHAR,
            coalesce(breaking_minutes, 0)::VARCHAR, absence_minutes::VARCHAR, over_time_minutes::VARCHAR,
            midnight_working_minutes::VARCHAR, over_60_over_time_minutes::VARCHAR]] AS fields
    FROM (
        SELECT 'stored' AS state, * FROM attendances
        UNION ALL BY NAME SELECT 'imported' AS state, * FROM imported_attendances
    ) a
    LEFT JOIN work_schedules w USING (employee_id, attendance_date)
    LEFT JOIN timecards t USING (employee_id, attendance_date)
)
