-- Staged lead fact before validation.
-- @warehouse
done AS (SELECT 1)
SELECT * FROM staged_leads
