SELECT seq, EmployeeID FROM reviews r
WHERE EmployeeID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payroll p WHERE p.EmployeeID = r.EmployeeID)
