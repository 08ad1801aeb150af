-- Money obligated by funding agency, vendor state and signing year, with the subtotals of every choice of the three.
WITH once AS (
  SELECT DISTINCT url, solicitation_id, mod_number, award_id, ref_idv_id, award_type, obligated_amount, total_obligated_amount, signed_date, contracting_office_id, contracting_office, funding_request_id, funding_request, legal_business_name, dban, city, state, unique_entity_id, has_socio_data, business_type, socio_data, line_of_business, relationship_with_government, other_government_entities, organization_factors, educational_entities, certifications, description
  FROM contract_mods),
clean AS (
  SELECT CASE WHEN award_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE award_id END AS award_id,
         CASE WHEN ref_idv_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE ref_idv_id END AS ref_idv_id,
         CASE WHEN funding_request IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE funding_request END AS funding_request,
         CASE WHEN state IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE state END AS state,
         CASE WHEN legal_business_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE legal_business_name END AS legal_business_name,
         CASE WHEN obligated_amount IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE obligated_amount END AS obligated_amount,
         CASE WHEN signed_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE signed_date END AS signed_date
  FROM once),
read AS (
  SELECT funding_request, state, legal_business_name, award_id, coalesce(ref_idv_id, '') AS ref_idv_id,
         CASE WHEN regexp_full_match(trim(signed_date, E' \t\n\r'), '\d{2}/\d{2}/\d{4}')
              THEN year(try_strptime(trim(signed_date, E' \t\n\r'), '%m/%d/%Y')) END AS year,
         CASE WHEN regexp_full_match(trim(obligated_amount, E' \t\n\r'), '[+-]?\$?(\d[\d,]*(\.\d{0,2})?|\.\d{1,2})')
              THEN try_cast(replace(replace(trim(obligated_amount, E' \t\n\r'), '$', ''), ',', '') AS decimal(28,2)) END AS amount
  FROM clean
  WHERE award_id IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(funding_request) = 0 THEN 'funding_request' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS level,
       funding_request, state, year, count(*) AS n_mods, count(DISTINCT (award_id, ref_idv_id)) AS n_contracts,
       count(DISTINCT legal_business_name) AS n_vendors, coalesce(sum(amount), 0)::decimal(38,2) AS obligated,
       count(*) - count(amount) AS n_unreadable
FROM read
GROUP BY CUBE (funding_request, state, year)
