-- The usable trades of each delivered response.
SELECT *, date_trunc('minute', time_kst) AS minute_kst FROM records WHERE reason IS NULL
