SELECT * FROM payroll ORDER BY seq LIMIT 5
