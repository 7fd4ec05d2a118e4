SELECT archetype, sum(total_matches)::BIGINT AS total_matches, sum(wins)::BIGINT AS total_wins,
       sum(losses)::BIGINT AS total_losses, sum(ties)::BIGINT AS total_ties,
       avg(win_rate) AS avg_win_rate
FROM mart_archetype_stats
GROUP BY archetype
