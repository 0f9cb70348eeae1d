SELECT 'payroll' AS source, COUNT(*) AS rows FROM payroll
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'trainings', COUNT(*) FROM trainings
UNION ALL SELECT 'candidates', COUNT(*) FROM candidates
