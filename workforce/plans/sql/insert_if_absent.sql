SELECT DISTINCT EmployeeID, PaymentDate FROM (
    SELECT EmployeeID, PaymentDate FROM payroll WHERE EmployeeID IS NOT NULL
    UNION ALL
    SELECT EmployeeID, PaymentDate FROM payroll_delta WHERE EmployeeID IS NOT NULL)
