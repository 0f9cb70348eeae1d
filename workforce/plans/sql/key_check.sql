WITH counts AS (SELECT EmployeeID, ReviewPeriod, COUNT(*) AS rows FROM reviews GROUP BY ALL)
SELECT 'duplicate_key' AS rule, EmployeeID, ReviewPeriod, rows FROM counts WHERE rows > 1
UNION ALL
SELECT 'null_key', EmployeeID, ReviewPeriod, rows FROM counts WHERE EmployeeID IS NULL OR ReviewPeriod IS NULL
