-- Versions of each employee's department, position and salary over the dated rows of both payroll batches.
WITH dated AS (
    SELECT EmployeeID, PaymentDate, Department, Position, Salary
    FROM (SELECT * FROM payroll UNION ALL SELECT * FROM payroll_delta)
    WHERE EmployeeID IS NOT NULL AND PaymentDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY EmployeeID, PaymentDate ORDER BY seq DESC) = 1
), starts AS (
    SELECT * FROM dated
    WINDOW w AS (PARTITION BY EmployeeID ORDER BY PaymentDate)
    QUALIFY row_number() OVER w = 1 OR Department IS DISTINCT FROM lag(Department) OVER w
         OR Position IS DISTINCT FROM lag(Position) OVER w OR Salary IS DISTINCT FROM lag(Salary) OVER w
)
SELECT EmployeeID, PaymentDate AS ValidFrom,
       lead(PaymentDate) OVER (PARTITION BY EmployeeID ORDER BY PaymentDate) AS ValidTo, Department, Position, Salary
FROM starts
