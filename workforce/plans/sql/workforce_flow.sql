-- Headcount, joiners and leavers per month and department.
WITH e AS (
    SELECT EmployeeID, date_trunc('month', MIN(PaymentDate)) AS a, date_trunc('month', MAX(PaymentDate)) AS z,
           lower(regexp_replace(arg_max(struct_pack(d := Department), seq).d, '^\s+|\s+$', '', 'g')) AS Department
    FROM payroll WHERE EmployeeID IS NOT NULL GROUP BY 1 HAVING MIN(PaymentDate) IS NOT NULL
), months AS (
    SELECT *, unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS m FROM e
)
SELECT strftime(m, '%Y-%m') AS Month, Department, COUNT(*) AS Headcount,
       COUNT(*) FILTER (m = a AND m > (SELECT MIN(a) FROM e)) AS Joiners,
       COUNT(*) FILTER (m = z AND m < (SELECT MAX(z) FROM e)) AS Leavers
FROM months GROUP BY 1, 2
