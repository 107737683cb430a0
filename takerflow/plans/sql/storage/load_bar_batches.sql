SELECT * FROM stored
UNION ALL SELECT * FROM accepted_loads
