SELECT DISTINCT * FROM stored
