-- Distinct employee attribute rows of payroll and the last arrival of each.
SELECT EmployeeID, Name, Gender, Age, Department, Position, Salary, OvertimePay, MAX(seq) AS LastSeq
FROM payroll GROUP BY ALL
