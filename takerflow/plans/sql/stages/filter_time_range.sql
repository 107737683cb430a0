SELECT * FROM stored WHERE minute_kst >= (SELECT max(minute_kst) FROM stored) - INTERVAL 24 HOUR
