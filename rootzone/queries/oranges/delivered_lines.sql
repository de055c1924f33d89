-- Every line of every delivered file, cut into unquoted cells.
WITH numbered AS (
    SELECT file_name, delivered_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw
    FROM (
        SELECT *, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
        FROM csv_files
    )
), cut AS (
    SELECT *, regexp_replace(raw, '\r$', '') AS line,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"(?:[^",][^,]*)?|[^,]*)', 1) AS quoted
    FROM numbered
)
SELECT file_name, delivered_at, line_no, line,
       [if(c LIKE '"%', replace(regexp_replace(c, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), c)
        FOR c IN quoted] AS cells,
       NOT regexp_full_match(
           ',' || line, '(,("([^"]|"")*"([^",][^,]*)?|([^",][^,]*)?))*'
       ) AS has_open_quote
FROM cut
