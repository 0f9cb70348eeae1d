WITH labelled AS (
    SELECT seq,
           CASE WHEN Comments = 'Needs improvement' THEN 0
                WHEN Rating IS NOT NULL AND NOT isnan(Rating) AND Rating >= 2 THEN 1 ELSE 0 END AS class
    FROM reviews
)
SELECT seq, class, CASE class WHEN 1 THEN 'Good Performance' WHEN 0 THEN 'Low Performance' END AS Prediction
FROM labelled
