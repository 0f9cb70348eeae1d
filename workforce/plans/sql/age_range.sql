SELECT seq, Age,
       CASE WHEN Age BETWEEN 20 AND 29 THEN '20-29' WHEN Age BETWEEN 30 AND 39 THEN '30-39'
            WHEN Age BETWEEN 40 AND 49 THEN '40-49' ELSE '50+' END AS AgeRange
FROM payroll
