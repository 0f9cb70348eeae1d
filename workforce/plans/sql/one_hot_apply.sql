-- Employees' Position as indicators over the candidates' sorted position list.
WITH cats AS (
    SELECT list(Position ORDER BY Position) AS c
    FROM (SELECT DISTINCT Position FROM candidates WHERE Position IS NOT NULL)
)
SELECT seq, list_transform(c, lambda x: CASE WHEN x = p.Position THEN 1 ELSE 0 END) AS indicators
FROM payroll p, cats
