-- Candidate ages standardized with the usable ages' mean and population deviation.
WITH s AS (
    SELECT AVG(Age) AS mean, CASE WHEN stddev_pop(Age) = 0 THEN 1.0 ELSE stddev_pop(Age) END AS scale
    FROM candidates WHERE isfinite(Age)
)
SELECT CandidateID, Age,
       CASE WHEN Age IS NULL OR NOT isfinite(Age) THEN NULL ELSE (Age - mean) / scale END AS AgeScaled
FROM candidates, s
