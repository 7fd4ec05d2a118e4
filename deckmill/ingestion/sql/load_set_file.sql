SELECT line_no, fields[1] AS set_name, fields[2] AS abbreviation,
       try_cast(fields[3] AS DATE) AS release_date, fields[4] AS regulation
FROM lookup_records
WHERE file_name = 'sets.csv' AND len(fields) = 4
  AND set_name IS NOT NULL AND abbreviation IS NOT NULL AND release_date IS NOT NULL
  AND regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') AND fields[3] NOT LIKE '0000%'
