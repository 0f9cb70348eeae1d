SELECT Comments, COUNT(*) AS count FROM reviews WHERE Comments IS NOT NULL GROUP BY Comments
