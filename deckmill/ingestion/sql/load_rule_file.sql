SELECT (line_no - 1)::BIGINT AS meta_rank, fields[1] AS card_name_1, fields[2] AS card_name_2,
       fields[3] AS archetype, fields[4] AS sub_archetype
FROM lookup_records
WHERE file_name = 'rules.csv' AND len(fields) = 4
  AND card_name_1 IS NOT NULL AND archetype IS NOT NULL AND sub_archetype IS NOT NULL
