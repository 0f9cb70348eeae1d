-- Candidate rows with warehouse types: Age rounded half away from zero, strict yyyy-MM-dd dates.
SELECT CandidateID, Name, Gender,
       CASE WHEN Age IS NULL OR NOT isfinite(Age) THEN NULL ELSE TRY_CAST(round(Age) AS INTEGER) END AS Age,
       Position,
       CASE WHEN regexp_full_match(ApplicationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(ApplicationDate, '%Y-%m-%d') AS DATE) END AS ApplicationDate,
       Status,
       CASE WHEN regexp_full_match(InterviewDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(InterviewDate, '%Y-%m-%d') AS DATE) END AS InterviewDate,
       OfferStatus, CAST(NULL AS VARCHAR) AS Prediction
FROM candidates
