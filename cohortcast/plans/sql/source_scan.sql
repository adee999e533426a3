SELECT 'users' AS source, * FROM users
UNION ALL BY NAME SELECT 'payments' AS source, * FROM payments
UNION ALL BY NAME SELECT 'forecast_1m' AS source, * FROM forecast_1m
