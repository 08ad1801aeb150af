-- First dump row per normalised company name.
WITH rows AS (SELECT row_ord, company, city, state, replace(replace(lower(company), '.', ''), ',', '') AS norm
              FROM award_dump WHERE company IS NOT NULL)
SELECT norm, (array_agg(company ORDER BY row_ord))[1] AS company, (array_agg(city ORDER BY row_ord))[1] AS city,
       (array_agg(state ORDER BY row_ord))[1] AS state, count(*) AS n_rows
FROM rows GROUP BY norm
