SELECT delivery_id, line_no, working_minutes, breaking_minutes, absence_minutes, over_time_minutes,
    midnight_working_minutes, over_60_over_time_minutes,
    len([x FOR x IN f[9:14] IF x = ''])::INT AS defaulted_fields
FROM attendance_lines
