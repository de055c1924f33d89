-- The well-formed lines after each header, with that header.
SELECT l.file_name, l.delivered_at, l.line_no, l.cells, h.cells AS header
FROM delivered_lines l
JOIN delivered_lines h ON h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1 AND l.line <> '' AND NOT l.has_open_quote AND len(l.cells) <= len(h.cells)
