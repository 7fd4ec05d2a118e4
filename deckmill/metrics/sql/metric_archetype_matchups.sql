SELECT p1_archetype, p2_archetype, sum(total_matches)::BIGINT AS total_matches,
       sum(wins)::BIGINT AS total_wins, sum(losses)::BIGINT AS total_losses,
       sum(ties)::BIGINT AS total_ties,
       avg(win_ties_rate) AS win_ties_rate, avg(win_no_ties_rate) AS win_no_ties_rate
FROM mart_archetype_matchups
GROUP BY p1_archetype, p2_archetype
