SELECT *, (epoch_us(TIMESTAMP '2026-04-15 06:04:00') - epoch_us(created_at)) // 86400000000 AS age_days
FROM lake_files
WHERE age_days >= 90
