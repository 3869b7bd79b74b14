SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'attendances', count(*) FROM attendances
UNION ALL SELECT 'work_schedules', count(*) FROM work_schedules
UNION ALL SELECT 'timecards', count(*) FROM timecards
