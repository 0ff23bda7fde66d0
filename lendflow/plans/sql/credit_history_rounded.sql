-- Credit history with the account age in months rounded to one decimal, ties to even.
SELECT
  customer_number,
  credit_score,
  num_credit_accounts,
  oldest_credit_line_age,
  round_even(oldest_account_age_months * 10, 0) / 10 AS oldest_account_age_months,
  total_credit_limit,
  num_delinquencies_2yrs,
  num_inquiries_6mo,
  recent_inquiry_count,
  num_public_records,
  num_collections,
  account_diversity_index,
  received_at
FROM credit_history
