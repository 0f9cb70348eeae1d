SELECT seq, EmployeeID, Name, ReviewPeriod, Rating, Comments
FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID, ReviewPeriod ORDER BY seq DESC) AS rn FROM reviews)
WHERE rn = 1
