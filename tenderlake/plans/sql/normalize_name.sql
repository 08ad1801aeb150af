-- Distinct dump companies and their normalised name.
SELECT company, replace(replace(lower(company), '.', ''), ',', '') AS norm
FROM (SELECT DISTINCT company FROM award_dump WHERE company IS NOT NULL)
