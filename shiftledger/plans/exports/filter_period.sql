SELECT * FROM attendances WHERE attendance_date BETWEEN '2024-05-01' AND '2024-05-31'
