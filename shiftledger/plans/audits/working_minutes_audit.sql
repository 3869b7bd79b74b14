SELECT employee_id, attendance_date, end_minute - start_minute AS span_minutes, breaking_minutes,
    greatest(span_minutes::BIGINT - breaking_minutes, 0) AS expected_minutes, working_minutes AS recorded_minutes,
    coalesce(working_minutes, 0) - expected_minutes AS difference
FROM attendances
JOIN clocked USING (employee_id, attendance_date)
JOIN work_schedules USING (employee_id, attendance_date)
WHERE end_minute > start_minute AND breaking_minutes IS NOT NULL AND difference <> 0
