SELECT entity_id,
  coalesce(list_sum(list_transform(spending.categories, lambda c: coalesce(c.amount, 0))), 0) AS spending_total,
  coalesce(len(spending.categories), 0) AS n_categories,
  coalesce(list_sum(list_transform(investments.portfolio, lambda c: coalesce(c.amount, 0))), 0) AS portfolio_total,
  coalesce(len(investments.portfolio), 0) AS n_holdings
FROM applicants
