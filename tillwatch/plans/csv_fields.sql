-- Each CSV record with its ten unquoted fields, or null if it does not split into ten.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){10}') THEN [
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
] END AS f
FROM csv_lines
WHERE line_no > 1 AND line_text <> ''
