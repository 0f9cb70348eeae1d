-- Label 0 for 'Needs improvement', else 1 for a rating of at least 2 (NULL and NaN give 0).
SELECT seq,
       CASE WHEN Comments = 'Needs improvement' THEN 0
            WHEN Rating IS NOT NULL AND NOT isnan(Rating) AND Rating >= 2 THEN 1 ELSE 0 END AS label
FROM reviews
