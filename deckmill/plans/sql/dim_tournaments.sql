SELECT md5(coalesce(tournament_page, '_dbt_utils_surrogate_key_null_')) AS tournament_id,
       tournament_page AS tournament_url,
       if(regexp_matches(data_date, '^\d{4}-\d\d-\d\d(T|$)') AND data_date NOT LIKE '0000%',
          try_cast(data_date[:10] AS DATE), NULL) AS tournament_date,
       data_name AS tournament_name, data_organizer AS organizer, data_format AS format,
       if(regexp_full_match(data_players, '\d{1,9}'), try_cast(data_players AS INT), NULL)
           AS player_count,
       data_winner AS winner_name
FROM current_tournaments
