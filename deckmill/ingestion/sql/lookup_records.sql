-- The fields of each CSV line below a header; empty ones are null.
SELECT file_name, line_no,
       [nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field),
               '')
        FOR field IN regexp_extract_all(
            regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM lookup_lines
WHERE line_no > 1
