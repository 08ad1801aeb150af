-- One decision per firm of the override sheet, the latest entry winning.
SELECT firm, (array_agg(company ORDER BY entry_id DESC))[1] AS company, count(*) AS n_entries
FROM name_overrides GROUP BY firm
