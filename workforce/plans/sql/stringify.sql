SELECT CAST(seq AS VARCHAR) AS seq, CAST(EmployeeID AS VARCHAR) AS EmployeeID, Name, Gender,
       CAST(Age AS VARCHAR) AS Age, Department, Position, CAST(Salary AS VARCHAR) AS Salary,
       CAST(OvertimePay AS VARCHAR) AS OvertimePay, CAST(PaymentDate AS VARCHAR) AS PaymentDate
FROM payroll
