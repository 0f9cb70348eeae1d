-- Employee table from payroll rows within the column limits: latest row per employee.
WITH valid AS (
    SELECT * FROM payroll
    WHERE EmployeeID IS NOT NULL AND coalesce(length(Name), 0) <= 255 AND coalesce(length(Gender), 0) <= 10
      AND coalesce(length(Department), 0) <= 255 AND coalesce(length(Position), 0) <= 255
)
SELECT EmployeeID, Name, Gender, Age, Department, Position, Salary, OvertimePay
FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY seq DESC) AS rn FROM valid)
WHERE rn = 1
