-- Mean ratings before and after the completed courses of each training program.
WITH t AS (
    SELECT seq, EmployeeID AS e, TrainingProgram, StartDate AS s, EndDate AS d, Status,
           CASE WHEN regexp_full_match(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g')
                                             AS DECIMAL(38,6)), 0) AS BIGINT) END AS emp,
           CASE WHEN regexp_full_match(StartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE) END AS sd,
           CASE WHEN regexp_full_match(EndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE) END AS ed
    FROM trainings
), ok AS (
    SELECT * FROM t
    WHERE NOT (e IS NOT NULL AND emp IS NULL) AND coalesce(length(TrainingProgram), 0) <= 255
      AND NOT (s IS NOT NULL AND sd IS NULL) AND NOT (d IS NOT NULL AND ed IS NULL)
      AND coalesce(length(Status), 0) <= 50
      AND (emp IS NULL OR emp IN (SELECT EmployeeID FROM payroll WHERE EmployeeID IS NOT NULL))
), courses AS (
    SELECT emp AS EmployeeID, sd AS StartDate, TrainingProgram, ed AS EndDate, Status
    FROM (SELECT *, row_number() OVER (PARTITION BY emp, sd ORDER BY seq DESC) AS rn FROM ok)
    WHERE rn = 1
), rated AS (
    SELECT EmployeeID, ReviewPeriod, CASE WHEN isfinite(Rating) THEN CAST(round(Rating, 2) AS DECIMAL(3,2)) END AS Rating
    FROM reviews
    WHERE (Rating IS NULL OR isnan(Rating) OR abs(Rating) < 10)
      AND EmployeeID IN (SELECT EmployeeID FROM payroll WHERE EmployeeID IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY EmployeeID, ReviewPeriod ORDER BY seq DESC) = 1
), quarters AS (
    SELECT EmployeeID, Rating,
           make_date(CAST(ReviewPeriod[4:7] AS INT), CAST(ReviewPeriod[2:2] AS INT) * 3 - 2, 1) AS began
    FROM rated WHERE Rating IS NOT NULL AND regexp_full_match(ReviewPeriod, 'Q[1-4] [0-9]{4}')
), pairs AS (
    SELECT c.TrainingProgram,
           (SELECT arg_max(q.Rating, q.began) FROM quarters q
            WHERE q.EmployeeID = c.EmployeeID AND q.began + INTERVAL 3 MONTH <= c.StartDate) AS before,
           (SELECT arg_min(q.Rating, q.began) FROM quarters q
            WHERE q.EmployeeID = c.EmployeeID AND q.began > c.EndDate) AS after
    FROM courses c
    WHERE c.EndDate >= c.StartDate AND lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) = 'completed'
)
SELECT TrainingProgram, COUNT(*) AS Courses, round(AVG(before), 6) AS RatingBefore, round(AVG(after), 6) AS RatingAfter
FROM pairs WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY 1
