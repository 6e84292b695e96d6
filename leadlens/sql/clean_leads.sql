-- One clean row per CRM prospect.
-- @warehouse
done AS (SELECT 1)
SELECT * FROM clean
