-- Distinct non-NULL positions of candidates ranked in code-point order.
SELECT Position AS category, CAST(row_number() OVER (ORDER BY Position) AS INTEGER) AS position
FROM (SELECT DISTINCT Position FROM candidates WHERE Position IS NOT NULL)
