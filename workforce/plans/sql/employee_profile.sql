-- One record per employee: latest attributes, payments, reviews and trainings.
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
), employees AS (
    SELECT EmployeeID, arg_max(struct_pack(a := Name, b := Department, c := Position), seq) AS latest,
           COUNT(DISTINCT coalesce(PaymentDate, DATE '0001-01-01')) AS Payments, MAX(PaymentDate) AS LastPayment
    FROM payroll WHERE EmployeeID IS NOT NULL GROUP BY 1
), r AS (SELECT EmployeeID, COUNT(*) AS n, round(AVG(Rating), 6) AS mean FROM rated GROUP BY 1
), c AS (SELECT EmployeeID, COUNT(*) AS n,
                COUNT(*) FILTER (lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) = 'completed') AS done
         FROM courses GROUP BY 1)
SELECT e.EmployeeID, latest.a AS Name, latest.b AS Department, latest.c AS Position, Payments, LastPayment,
       coalesce(r.n, 0) AS Reviews, r.mean AS AverageRating, coalesce(c.n, 0) AS Trainings,
       coalesce(c.done, 0) AS TrainingsCompleted
FROM employees e LEFT JOIN r ON r.EmployeeID = e.EmployeeID LEFT JOIN c ON c.EmployeeID = e.EmployeeID
