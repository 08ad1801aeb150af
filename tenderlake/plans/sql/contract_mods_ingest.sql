-- The modification export with missing tokens as NULL, validated: award_id, then mod_number.
WITH mods AS (
  SELECT row_ord,
         CASE WHEN url IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE url END AS url,
         CASE WHEN solicitation_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE solicitation_id END AS solicitation_id,
         CASE WHEN mod_number IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE mod_number END AS mod_number,
         CASE WHEN award_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE award_id END AS award_id,
         CASE WHEN ref_idv_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE ref_idv_id END AS ref_idv_id,
         CASE WHEN award_type IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE award_type END AS award_type,
         CASE WHEN obligated_amount IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE obligated_amount END AS obligated_amount,
         CASE WHEN total_obligated_amount IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE total_obligated_amount END AS total_obligated_amount,
         CASE WHEN signed_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE signed_date END AS signed_date,
         CASE WHEN contracting_office_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE contracting_office_id END AS contracting_office_id,
         CASE WHEN contracting_office IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE contracting_office END AS contracting_office,
         CASE WHEN funding_request_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE funding_request_id END AS funding_request_id,
         CASE WHEN funding_request IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE funding_request END AS funding_request,
         CASE WHEN legal_business_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE legal_business_name END AS legal_business_name,
         CASE WHEN dban IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE dban END AS dban,
         CASE WHEN city IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE city END AS city,
         CASE WHEN state IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE state END AS state,
         CASE WHEN unique_entity_id IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE unique_entity_id END AS unique_entity_id,
         has_socio_data,
         CASE WHEN business_type IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE business_type END AS business_type,
         CASE WHEN socio_data IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE socio_data END AS socio_data,
         CASE WHEN line_of_business IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE line_of_business END AS line_of_business,
         CASE WHEN relationship_with_government IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE relationship_with_government END AS relationship_with_government,
         CASE WHEN other_government_entities IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE other_government_entities END AS other_government_entities,
         CASE WHEN organization_factors IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE organization_factors END AS organization_factors,
         CASE WHEN educational_entities IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE educational_entities END AS educational_entities,
         CASE WHEN certifications IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE certifications END AS certifications,
         CASE WHEN description IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>', '#N/A') THEN NULL ELSE description END AS description,
         loaded_at
  FROM contract_mods)
SELECT row_ord, url, solicitation_id, mod_number, award_id, ref_idv_id, award_type, obligated_amount, total_obligated_amount, signed_date, contracting_office_id, contracting_office, funding_request_id, funding_request, legal_business_name, dban, city, state, unique_entity_id, has_socio_data, business_type, socio_data, line_of_business, relationship_with_government, other_government_entities, organization_factors, educational_entities, certifications, description,
       award_id IS NOT NULL AND mod_number IS NOT NULL AS valid,
       CASE WHEN award_id IS NULL THEN 'no_award_id' WHEN mod_number IS NULL THEN 'no_mod_number' END AS reason,
       loaded_at
FROM mods
