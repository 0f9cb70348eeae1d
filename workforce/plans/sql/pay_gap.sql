-- Median salaries of women and men in the same position.
WITH latest AS (
    SELECT EmployeeID, arg_max(struct_pack(p := Position, g := Gender, s := Salary), seq) AS r
    FROM payroll WHERE EmployeeID IS NOT NULL GROUP BY 1
), paid AS (
    SELECT r.p AS Position, CAST(r.s * 100 AS BIGINT) AS pay,
           CASE WHEN lower(regexp_replace(r.g, '^\s+|\s+$', '', 'g')) IN ('female', 'f') THEN 1
                WHEN lower(regexp_replace(r.g, '^\s+|\s+$', '', 'g')) IN ('male', 'm') THEN 0 END AS woman
    FROM latest WHERE r.s > 0
), m AS (
    SELECT Position, COUNT(*) FILTER (woman = 1) AS Women, COUNT(*) FILTER (woman = 0) AS Men,
           median(pay) FILTER (woman = 1) AS w, median(pay) FILTER (woman = 0) AS h
    FROM paid WHERE woman IS NOT NULL GROUP BY 1
)
SELECT Position, Women, Men, CAST(floor(w + 0.5) / 100 AS DECIMAL(15,2)) AS MedianWomen,
       CAST(floor(h + 0.5) / 100 AS DECIMAL(15,2)) AS MedianMen, 100 * (h - w) / h AS GapPercent
FROM m WHERE Women > 0 AND Men > 0
