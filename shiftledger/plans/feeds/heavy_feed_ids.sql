SELECT split_part(line_text, ',', 1) AS employee_id_a, count(*) AS estimated_lines,
    sum(count(*)) OVER ()::BIGINT AS total_lines
FROM all_lines WHERE feed = 'attendances' AND line_no > 0
GROUP BY employee_id_a
QUALIFY estimated_lines * 100 >= total_lines
