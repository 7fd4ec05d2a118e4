SELECT archetype, sum(archetype_participants)::BIGINT AS archetype_participants,
       sum(total_participants)::BIGINT AS total_participants,
       sum(total_matches)::BIGINT AS total_matches, sum(wins)::BIGINT AS total_wins,
       avg(meta_share) AS avg_meta_share, avg(win_rate) AS avg_win_rate
FROM mart_monthly_meta_shifts
GROUP BY archetype
