SELECT set_name, archetype, sum(total_matches)::BIGINT AS total_matches,
       avg(win_rate) AS avg_win_rate
FROM mart_archetype_stats
WHERE archetype IN ('Vorlith', 'Quenmoth') AND set_name IS NOT NULL
GROUP BY set_name, archetype
