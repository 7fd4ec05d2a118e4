SELECT set_name, archetype, sum(total_matches)::BIGINT AS total_matches,
       sum(round(win_rate * 100)) / (100 * count(*)) AS avg_win_rate
FROM mart_archetype_stats
WHERE set_name = (
    SELECT set_name FROM mart_archetype_stats JOIN card_sets USING (set_name)
    ORDER BY release_date DESC, set_name LIMIT 1)
GROUP BY set_name, archetype
ORDER BY avg_win_rate DESC, archetype
LIMIT 5
