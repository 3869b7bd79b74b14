SELECT table_name, employee_id, attendance_date, family_name, given_name, is_valid,
    attendance_type_code, working_minutes, absence_minutes, over_time_minutes,
    midnight_working_minutes, over_60_over_time_minutes, creation_date, last_update_date
FROM (
    SELECT 'employees' AS table_name, * FROM imported_employees
    UNION ALL BY NAME
    SELECT 'attendances' AS table_name, * FROM imported_attendances
)
