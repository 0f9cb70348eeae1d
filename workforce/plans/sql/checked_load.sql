-- Every (seq, rule) a review batch breaks: unknown employee, rating that cannot fit, period too long.
SELECT seq, 'orphan' AS rule FROM reviews
WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM payroll WHERE EmployeeID IS NOT NULL)
UNION ALL
SELECT seq, 'bad_rating' FROM reviews WHERE Rating IS NOT NULL AND NOT isnan(Rating) AND abs(Rating) >= 10
UNION ALL
SELECT seq, 'too_long' FROM reviews WHERE length(ReviewPeriod) > 255
