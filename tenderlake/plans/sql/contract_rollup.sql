-- Contract rollup: one row per (award_id, ref_idv_id) over modifications with missing tokens as NULL.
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
  FROM contract_mods),
rows AS (
  SELECT *, coalesce(ref_idv_id, '') AS ref,
         CASE WHEN mod_number = '0' THEN obligated_amount ELSE total_obligated_amount END AS total,
         coalesce(description, 'nan') AS d
  FROM mods WHERE award_id IS NOT NULL),
firsts AS (SELECT award_id, ref, d, min(row_ord) AS o FROM rows GROUP BY award_id, ref, d),
descs AS (SELECT award_id, ref, string_agg(d, ', ' ORDER BY o) AS description FROM firsts GROUP BY award_id, ref)
SELECT r.award_id, r.ref AS ref_idv_id, count(r.mod_number) AS mod_count,
       (array_agg(r.total ORDER BY r.row_ord DESC) FILTER (WHERE r.total IS NOT NULL))[1] AS total_obligated_amount,
       (array_agg(r.signed_date ORDER BY r.row_ord) FILTER (WHERE r.signed_date IS NOT NULL))[1] AS signed_date,
       any_value(s.description) AS description,
       (array_agg(r.url ORDER BY r.row_ord DESC))[1] AS url,
       (array_agg(r.solicitation_id ORDER BY r.row_ord DESC))[1] AS solicitation_id,
       (array_agg(r.award_type ORDER BY r.row_ord DESC))[1] AS award_type,
       (array_agg(r.contracting_office_id ORDER BY r.row_ord DESC))[1] AS contracting_office_id,
       (array_agg(r.contracting_office ORDER BY r.row_ord DESC))[1] AS contracting_office,
       (array_agg(r.funding_request_id ORDER BY r.row_ord DESC))[1] AS funding_request_id,
       (array_agg(r.funding_request ORDER BY r.row_ord DESC))[1] AS funding_request,
       (array_agg(r.legal_business_name ORDER BY r.row_ord DESC))[1] AS legal_business_name,
       (array_agg(r.dban ORDER BY r.row_ord DESC))[1] AS dban,
       (array_agg(r.city ORDER BY r.row_ord DESC))[1] AS city,
       (array_agg(r.state ORDER BY r.row_ord DESC))[1] AS state,
       (array_agg(r.unique_entity_id ORDER BY r.row_ord DESC))[1] AS unique_entity_id,
       (array_agg(r.business_type ORDER BY r.row_ord DESC))[1] AS business_type,
       (array_agg(r.socio_data ORDER BY r.row_ord DESC))[1] AS socio_data,
       (array_agg(r.line_of_business ORDER BY r.row_ord DESC))[1] AS line_of_business,
       (array_agg(r.relationship_with_government ORDER BY r.row_ord DESC))[1] AS relationship_with_government,
       (array_agg(r.organization_factors ORDER BY r.row_ord DESC))[1] AS organization_factors,
       (array_agg(r.certifications ORDER BY r.row_ord DESC))[1] AS certifications
FROM rows r JOIN descs s ON s.award_id = r.award_id AND s.ref = r.ref
GROUP BY r.award_id, r.ref
