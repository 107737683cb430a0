SELECT * FROM streamed_sums
