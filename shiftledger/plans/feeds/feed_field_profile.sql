WITH cells AS (
    SELECT feed, field_no::INT AS field_no, line_no, f[field_no] AS raw, nullif(raw, '') AS written,
        n[field_no] AS number
    FROM (SELECT feed, unnest(generate_series(1, field_count)) AS field_no FROM layouts)
    LEFT JOIN typed_lines USING (feed)
)
SELECT feed, field_no, count(line_no) - count(raw) AS missing_count, count(raw) - count(written) AS empty_count,
    count(DISTINCT written) AS distinct_count, max(strlen(written))::INT AS max_bytes,
    count(number) AS number_count, min(number) AS min_number, max(number) AS max_number,
    first(written ORDER BY frequency DESC, written) AS top_value
FROM (SELECT *, count(written) OVER (PARTITION BY feed, field_no, written) AS frequency FROM cells)
GROUP BY ALL
