SELECT seq, EmployeeID, PaymentDate FROM payroll
