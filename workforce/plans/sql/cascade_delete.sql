-- Removal requests: unknown employees are absent, employees with a payment outside the archive are refused.
WITH req AS (SELECT DISTINCT EmployeeID FROM departures WHERE EmployeeID IS NOT NULL),
known AS (SELECT DISTINCT EmployeeID FROM payroll WHERE EmployeeID IS NOT NULL),
paid AS (SELECT DISTINCT EmployeeID FROM (
    SELECT EmployeeID, PaymentDate FROM payroll EXCEPT SELECT EmployeeID, PaymentDate FROM payment_archive)),
rv AS (SELECT EmployeeID, COUNT(*) AS n FROM reviews GROUP BY 1),
tr AS (SELECT TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)) AS EmployeeID, COUNT(*) AS n
       FROM trainings GROUP BY 1),
o AS (
    SELECT r.EmployeeID,
           CASE WHEN k.EmployeeID IS NULL THEN 'absent' WHEN p.EmployeeID IS NOT NULL THEN 'refused' ELSE 'deleted' END AS outcome
    FROM req r LEFT JOIN known k ON r.EmployeeID = k.EmployeeID LEFT JOIN paid p ON r.EmployeeID = p.EmployeeID
)
SELECT o.EmployeeID, outcome,
       CAST(CASE WHEN outcome = 'deleted' THEN coalesce(rv.n, 0) ELSE 0 END AS BIGINT) AS reviews_removed,
       CAST(CASE WHEN outcome = 'deleted' THEN coalesce(tr.n, 0) ELSE 0 END AS BIGINT) AS trainings_removed
FROM o LEFT JOIN rv ON o.EmployeeID = rv.EmployeeID LEFT JOIN tr ON o.EmployeeID = tr.EmployeeID
