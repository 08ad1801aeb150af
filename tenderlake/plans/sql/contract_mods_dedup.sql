-- Modification rows landed more than once, collapsed to their first landing.
SELECT min(row_ord) AS row_ord, url, award_id, mod_number,
       (array_agg(loaded_at ORDER BY row_ord))[1] AS loaded_at, count(*) AS copies
FROM contract_mods
GROUP BY url, solicitation_id, mod_number, award_id, ref_idv_id, award_type, obligated_amount, total_obligated_amount, signed_date, contracting_office_id, contracting_office, funding_request_id, funding_request, legal_business_name, dban, city, state, unique_entity_id, has_socio_data, business_type, socio_data, line_of_business, relationship_with_government, other_government_entities, organization_factors, educational_entities, certifications, description
