-- Review mart: latest kept review per (employee, period) among reviews of known employees with a
-- rating that fits DECIMAL(3,2); average rating and count of ratings below 3 per period.
WITH cleaned AS (
    SELECT seq, EmployeeID, ReviewPeriod,
           CASE WHEN isnan(Rating) THEN NULL ELSE CAST(Rating AS DECIMAL(3,2)) END AS Rating
    FROM reviews
    WHERE (Rating IS NULL OR isnan(Rating) OR abs(Rating) < 10)
      AND (EmployeeID IS NULL OR EmployeeID IN (SELECT EmployeeID FROM payroll WHERE EmployeeID IS NOT NULL))
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID, ReviewPeriod ORDER BY seq DESC) AS rn
                   FROM cleaned) WHERE rn = 1
)
SELECT ReviewPeriod,
       CAST(round(AVG(Rating)::DECIMAL(18,8), 6) AS DECIMAL(7,6)) AS AverageRating,
       CAST(COUNT(*) FILTER (WHERE Rating < 3) AS BIGINT) AS LowPerformingEmployees
FROM latest GROUP BY 1
