-- Employees (latest payroll row per id) by gender and age band.
WITH employees AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY seq DESC) AS rn
                   FROM payroll WHERE EmployeeID IS NOT NULL)
    WHERE rn = 1
)
SELECT Gender,
       CASE WHEN Age BETWEEN 20 AND 29 THEN '20-29' WHEN Age BETWEEN 30 AND 39 THEN '30-39'
            WHEN Age BETWEEN 40 AND 49 THEN '40-49' ELSE '50+' END AS AgeRange,
       CAST(COUNT(*) AS BIGINT) AS TotalEmployees
FROM employees GROUP BY 1, 2
