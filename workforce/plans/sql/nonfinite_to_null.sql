SELECT seq, EmployeeID, Name, ReviewPeriod,
       CASE WHEN isnan(Rating) OR isinf(Rating) THEN NULL ELSE Rating END AS Rating, Comments
FROM reviews
