-- Repeated award-dump rows collapsed to their first row.
SELECT min(row_ord) AS row_ord, company, contract, award_year, award_amount, count(*) AS copies
FROM award_dump
GROUP BY company, award_title, agency, branch, phase, program, agency_tracking_number, contract, proposal_award_date, solicitation_number, award_year, award_amount, duns, uei, city, state, zip, abstract, number_employees
