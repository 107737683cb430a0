SELECT * FROM archive_bars
