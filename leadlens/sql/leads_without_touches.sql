-- Staged leads with no staged touch.
-- @warehouse
done AS (SELECT 1)
SELECT prospect_id FROM staged_leads
WHERE prospect_id NOT IN (SELECT prospect_id FROM prepared_touches)
