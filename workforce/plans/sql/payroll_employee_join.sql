-- Each distinct payment with the attributes of its employee's latest payroll row.
WITH employees AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY seq DESC) AS rn
                   FROM payroll WHERE EmployeeID IS NOT NULL)
    WHERE rn = 1
), payments AS (
    SELECT DISTINCT EmployeeID, PaymentDate FROM payroll WHERE EmployeeID IS NOT NULL
)
SELECT p.EmployeeID, p.PaymentDate, e.Name, e.Gender, e.Age, e.Department, e.Position, e.Salary, e.OvertimePay
FROM payments p JOIN employees e ON p.EmployeeID = e.EmployeeID
