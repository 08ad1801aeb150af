-- Award-dump text columns with missing tokens as NULL.
SELECT row_ord,
       CASE WHEN company IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE company END AS company,
       CASE WHEN contract IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE contract END AS contract,
       CASE WHEN proposal_award_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE proposal_award_date END AS proposal_award_date,
       CASE WHEN solicitation_number IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE solicitation_number END AS solicitation_number,
       CASE WHEN duns IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE duns END AS duns,
       CASE WHEN city IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE city END AS city,
       CASE WHEN state IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE state END AS state
FROM award_dump
