"""What the training and review tables hold after a load, as DuckDB SQL over the raw tables."""

# The training table's content (without its ids): conformed
# rows of known or unnamed employees, the latest arrival per (EmployeeID, StartDate).
TRAINING_TABLE_CONTENT_SQL = r"""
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
)
SELECT emp AS EmployeeID, sd AS StartDate, TrainingProgram, ed AS EndDate, Status
FROM (SELECT *, row_number() OVER (PARTITION BY emp, sd ORDER BY seq DESC) AS rn FROM ok)
WHERE rn = 1
"""


# The review table's content (without its ids): reviews whose
# rating fits DECIMAL(3,2), of employees present in the employee table (or of no employee), the
# latest arrival per (EmployeeID, ReviewPeriod), with the placeholder prediction.
REVIEW_TABLE_CONTENT_SQL = r"""
WITH employees AS (
    SELECT DISTINCT EmployeeID FROM payroll
    WHERE EmployeeID IS NOT NULL AND coalesce(length(Name), 0) <= 255
      AND coalesce(length(Gender), 0) <= 10 AND coalesce(length(Department), 0) <= 255
      AND coalesce(length(Position), 0) <= 255
), ok AS (
    SELECT seq, EmployeeID, ReviewPeriod,
           CASE WHEN isnan(Rating) OR isinf(Rating) THEN NULL
                ELSE CAST(round(Rating, 2) AS DECIMAL(3,2)) END AS Rating, Comments
    FROM reviews
    WHERE (Rating IS NULL OR isnan(Rating) OR isinf(Rating) OR abs(Rating) < 10)
      AND coalesce(length(ReviewPeriod), 0) <= 255
      AND (EmployeeID IS NULL OR EmployeeID IN (SELECT EmployeeID FROM employees))
)
SELECT EmployeeID, ReviewPeriod, Rating, Comments, 'SAMPLE' AS Prediction
FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID, ReviewPeriod ORDER BY seq DESC) AS rn
      FROM ok)
WHERE rn = 1
"""
