-- First column of each payroll row that breaks the employee table's limits.
SELECT seq,
       CASE WHEN EmployeeID IS NULL THEN 'EmployeeID'
            WHEN length(Name) > 255 THEN 'Name'
            WHEN length(Gender) > 10 THEN 'Gender'
            WHEN length(Department) > 255 THEN 'Department'
            WHEN length(Position) > 255 THEN 'Position' END AS failed
FROM payroll
