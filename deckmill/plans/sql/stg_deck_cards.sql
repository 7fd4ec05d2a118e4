SELECT deck_id AS source_participant_id,
       md5(concat_ws('-', deck_id, card_name, card_kind,
                     coalesce(card_code, '_dbt_utils_surrogate_key_null_'))) AS card_entry_id,
       card_name, card_code, sum(quantity)::BIGINT AS quantity, card_kind
FROM current_lines
GROUP BY deck_id, card_name, card_kind, card_code
