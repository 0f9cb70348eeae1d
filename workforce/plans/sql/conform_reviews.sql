-- Ratings as DECIMAL(3,2): missing and non-finite pass as NULL, values that cannot fit fail.
WITH x AS (
    SELECT seq, Rating, ReviewPeriod,
           Rating IS NOT NULL AND NOT isnan(Rating) AND NOT isinf(Rating) AS finite,
           CASE WHEN Rating IS NOT NULL AND NOT isnan(Rating) AND NOT isinf(Rating) AND abs(Rating) < 10
                THEN TRY_CAST(round(Rating, 2) AS DECIMAL(3,2)) END AS fixed
    FROM reviews
), f AS (
    SELECT seq, fixed,
           CASE WHEN finite AND fixed IS NULL THEN 'Rating'
                WHEN length(ReviewPeriod) > 255 THEN 'ReviewPeriod' END AS failed
    FROM x
)
SELECT seq, CASE WHEN failed IS NULL THEN fixed END AS Rating, failed FROM f
