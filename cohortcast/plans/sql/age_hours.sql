WITH {staged}
SELECT user_id, calc_dt, (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(calc_dt)) / 3.6e9 AS age_hours FROM latest
