-- Text-staged trainings converted to warehouse types; the first failing column is named.
WITH t AS (
    SELECT seq, EmployeeID AS e, TrainingProgram, StartDate AS s, EndDate AS d, Status,
           CASE WHEN regexp_full_match(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN TRY_CAST(round(TRY_CAST(regexp_replace(EmployeeID, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0) AS BIGINT) END AS emp,
           CASE WHEN regexp_full_match(StartDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(StartDate, '%Y-%m-%d') AS DATE) END AS sd,
           CASE WHEN regexp_full_match(EndDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(EndDate, '%Y-%m-%d') AS DATE) END AS ed
    FROM trainings
), f AS (
    SELECT *,
           CASE WHEN e IS NOT NULL AND emp IS NULL THEN 'EmployeeID'
                WHEN length(TrainingProgram) > 255 THEN 'TrainingProgram'
                WHEN s IS NOT NULL AND sd IS NULL THEN 'StartDate'
                WHEN d IS NOT NULL AND ed IS NULL THEN 'EndDate'
                WHEN length(Status) > 50 THEN 'Status' END AS failed
    FROM t
)
SELECT seq,
       CASE WHEN failed IS NULL THEN emp END AS EmployeeID,
       CASE WHEN failed IS NULL THEN sd END AS StartDate,
       CASE WHEN failed IS NULL THEN ed END AS EndDate,
       CASE WHEN failed IS NULL THEN Status END AS Status,
       failed
FROM f
