SELECT 'raw_payroll' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM payroll
UNION ALL SELECT 'raw_performance', COUNT(*) FROM reviews
UNION ALL SELECT 'raw_training', COUNT(*) FROM trainings
