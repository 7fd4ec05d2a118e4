SELECT archetype, suggested_card, sum(sample_size)::BIGINT AS sample_size,
       avg(win_rate_with_card) AS avg_win_rate_with_card,
       avg(win_rate_without_card) AS avg_win_rate_without_card,
       avg(relevance_score) AS avg_relevance_score,
       avg(suggested_quantity) AS avg_suggested_quantity
FROM mart_matchup_suggestions
GROUP BY archetype, suggested_card
