-- Newest-batch amounts whose currency is not exactly USD.
WITH b AS (SELECT * FROM staged_titles WHERE created_at = (SELECT max(created_at) FROM staged_titles)),
k AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_pos DESC, run_id DESC) = 1)
SELECT id AS imdb_code, 'budget' AS amount_kind, productionBudget_budget_amount AS amount,
       productionBudget_budget_currency AS currency
FROM k
WHERE productionBudget_budget_amount IS NOT NULL AND productionBudget_budget_currency IS DISTINCT FROM 'USD'
UNION ALL
SELECT id, 'gross', worldwideGross_total_amount, worldwideGross_total_currency
FROM k
WHERE worldwideGross_total_amount IS NOT NULL AND worldwideGross_total_currency IS DISTINCT FROM 'USD'
