SELECT name AS card_name, kind AS card_kind, if(kind = 'creature', code, NULL) AS card_code,
       sum(quantity)::BIGINT AS total_used, count(DISTINCT (tournament, player)) AS decks_containing
FROM merged_card_lines
WHERE incoming
GROUP BY ALL
