SELECT feed, count(line_no) AS lines_read FROM layouts LEFT JOIN split_lines USING (feed) GROUP BY feed
