-- Count, mean and population deviation (0 read as 1) of usable candidate ages.
SELECT CAST(COUNT(*) AS BIGINT) AS rows, AVG(Age) AS mean,
       CASE WHEN stddev_pop(Age) = 0 THEN 1.0 ELSE stddev_pop(Age) END AS scale
FROM candidates WHERE isfinite(Age)
