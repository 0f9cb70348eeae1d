SELECT CandidateID, OfferStatus, CASE WHEN OfferStatus = 'Hired' THEN 1 ELSE 0 END AS label FROM candidates
