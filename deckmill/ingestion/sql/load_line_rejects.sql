SELECT line_id, load_id, target_table, reason, line FROM checked_lines WHERE reason IS NOT NULL
