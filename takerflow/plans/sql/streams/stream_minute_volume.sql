SELECT * FROM archive_sums
