SELECT seq, CAST(Salary + OvertimePay AS DECIMAL(16,2)) AS TotalPay FROM payroll
