SELECT seq, EmployeeID, ReviewPeriod, Rating, Comments, 'SAMPLE' AS Prediction FROM reviews
