SELECT table_name, employee_id, attendance_date, creation_date, last_update_date, merge_result
FROM (
    SELECT 'employees' AS table_name, * FROM imported_employees
    UNION ALL BY NAME
    SELECT 'attendances' AS table_name, * FROM imported_attendances
)
WHERE merge_result <> 'untouched'
