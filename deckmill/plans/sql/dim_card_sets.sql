SELECT set_name, abbreviation AS set_abbreviation, release_date,
       release_date - 1 AS online_start_date
FROM card_sets
