${keyword_counts}
