SELECT DISTINCT
       md5(concat_ws('-', card_name, card_kind,
                     coalesce(card_code, '_dbt_utils_surrogate_key_null_'))) AS card_id,
       card_name, card_code, card_kind
FROM current_lines
