-- Staged touch fact: deduplicated touches of staged leads.
-- @warehouse
done AS (SELECT 1)
SELECT p.* FROM prepared_touches p WHERE p.prospect_id IN (SELECT prospect_id FROM staged_leads)
