-- Distinct dump companies and the key the scorers compare.
WITH c AS (SELECT DISTINCT company FROM award_dump WHERE company IS NOT NULL)
SELECT company,
       trim(lower(regexp_replace(replace(replace(lower(company), '.', ''), ',', ''), '[^\p{L}\p{N}_]', ' ', 'g')), ' ') AS key,
       trim(lower(regexp_replace(replace(replace(lower(regexp_replace(company, '[\x{80}-\x{FF}]', '', 'g')), '.', ''), ',', ''),
                                 '[^\p{L}\p{N}_]', ' ', 'g')), ' ') AS key_ascii
FROM c
