-- Employees of payroll upserted with the latest row per employee of the later batch.
WITH target AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY seq DESC) AS rn
                   FROM payroll WHERE EmployeeID IS NOT NULL) WHERE rn = 1
), batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY seq DESC) AS rn
                   FROM payroll_delta WHERE EmployeeID IS NOT NULL) WHERE rn = 1
)
SELECT EmployeeID, Name, Gender, Age, Department, Position, Salary, OvertimePay FROM batch
UNION ALL
SELECT EmployeeID, Name, Gender, Age, Department, Position, Salary, OvertimePay FROM target
WHERE EmployeeID NOT IN (SELECT EmployeeID FROM batch)
