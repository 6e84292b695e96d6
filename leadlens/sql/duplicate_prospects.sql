-- Prospect ids with more than one CRM row.
SELECT prospect_id, count(*) AS occurrences FROM crm_lead_timeline GROUP BY prospect_id HAVING count(*) > 1
