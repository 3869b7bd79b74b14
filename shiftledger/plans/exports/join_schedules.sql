SELECT a.* EXCLUDE (creation_date, last_update_date), scheduled_start_time, scheduled_end_time, breaking_minutes
FROM attendances a LEFT JOIN work_schedules USING (employee_id, attendance_date)
