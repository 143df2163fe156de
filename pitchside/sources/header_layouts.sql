-- Distinct header layouts of the deliveries.
SELECT trim(regexp_replace(line, '^\x{FEFF}', '')) AS layout,
       count(DISTINCT feed_path)::BIGINT AS files, count(DISTINCT delivery_id)::BIGINT AS deliveries,
       count(DISTINCT CASE WHEN starts_with(line, chr(65279)) THEN delivery_id END)::BIGINT AS with_mark
FROM feed_lines WHERE line_no = 0 GROUP BY 1
