SELECT origin, carrier_code, count(*)::BIGINT AS n_flights, avg(abs(epoch_us(off_block_at) - epoch_us(target_start_at)) / 60000000) AS mean_deviation,
       max(abs(epoch_us(off_block_at) - epoch_us(target_start_at)) / 60000000) AS max_deviation,
       avg((off_block_at < target_start_at)::INTEGER) AS share_early
FROM (${latest_reports}) r WHERE target_start_at IS NOT NULL GROUP BY origin, carrier_code
