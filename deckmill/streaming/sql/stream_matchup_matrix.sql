SELECT set_name, p1_archetype, p2_archetype, sum(total_matches)::BIGINT AS total_matches,
       sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses, sum(ties)::BIGINT AS ties
FROM mart_archetype_matchups
GROUP BY set_name, p1_archetype, p2_archetype
