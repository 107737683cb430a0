SELECT load_id, exchange_name, symbol, minute_text, loaded_at, violations
FROM checked_loads
WHERE violations != ''
