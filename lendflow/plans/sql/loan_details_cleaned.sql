-- Loan details with whole-dollar amounts and loan types mapped to four categories
-- (short codes first, then the best partial-ratio category scoring 70 or more; LCS by dynamic programming).
WITH loan_type_scores AS (
  SELECT k, ['Credit Card', 'Home Loan', 'Mortgage', 'Personal Loan'][list_position(sc, list_max(sc))] AS best_category, list_max(sc) AS best_score
  FROM (SELECT k, [CASE WHEN length(k) < length('Credit Card') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Credit Card') + 1), lambda j: substr('Credit Card', greatest(j, 1), least(length('Credit Card'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Credit Card') THEN list_max(list_transform(list_transform(range(2 - length('Credit Card'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Credit Card') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Credit Card') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Credit Card', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Credit Card') + 1), lambda k: 0))[-1] / (length('Credit Card') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Credit Card') + 1), lambda j: substr('Credit Card', greatest(j, 1), least(length('Credit Card'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Credit Card'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Credit Card') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Credit Card') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Credit Card', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Credit Card') + 1), lambda k: 0))[-1] / (length('Credit Card') + length(w))))) END, CASE WHEN length(k) < length('Home Loan') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Home Loan') + 1), lambda j: substr('Home Loan', greatest(j, 1), least(length('Home Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Home Loan') THEN list_max(list_transform(list_transform(range(2 - length('Home Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Home Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Home Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Home Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Home Loan') + 1), lambda k: 0))[-1] / (length('Home Loan') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Home Loan') + 1), lambda j: substr('Home Loan', greatest(j, 1), least(length('Home Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Home Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Home Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Home Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Home Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Home Loan') + 1), lambda k: 0))[-1] / (length('Home Loan') + length(w))))) END, CASE WHEN length(k) < length('Mortgage') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Mortgage') + 1), lambda j: substr('Mortgage', greatest(j, 1), least(length('Mortgage'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Mortgage') THEN list_max(list_transform(list_transform(range(2 - length('Mortgage'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Mortgage') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Mortgage') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Mortgage', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Mortgage') + 1), lambda k: 0))[-1] / (length('Mortgage') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Mortgage') + 1), lambda j: substr('Mortgage', greatest(j, 1), least(length('Mortgage'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Mortgage'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Mortgage') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Mortgage') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Mortgage', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Mortgage') + 1), lambda k: 0))[-1] / (length('Mortgage') + length(w))))) END, CASE WHEN length(k) < length('Personal Loan') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Personal Loan') + 1), lambda j: substr('Personal Loan', greatest(j, 1), least(length('Personal Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Personal Loan') THEN list_max(list_transform(list_transform(range(2 - length('Personal Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Personal Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Personal Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Personal Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Personal Loan') + 1), lambda k: 0))[-1] / (length('Personal Loan') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Personal Loan') + 1), lambda j: substr('Personal Loan', greatest(j, 1), least(length('Personal Loan'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Personal Loan'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Personal Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Personal Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Personal Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Personal Loan') + 1), lambda k: 0))[-1] / (length('Personal Loan') + length(w))))) END] AS sc FROM (SELECT DISTINCT lower(replace(replace(replace(coalesce(loan_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM loan_details) d
        WHERE k <> '' AND k NOT IN ('cc', 'hl', 'pl')) s
)
SELECT
  customer_id,
  CASE WHEN r.k = '' THEN NULL WHEN r.k = 'cc' THEN 'Credit Card' WHEN r.k = 'hl' THEN 'Home Loan' WHEN r.k = 'pl' THEN 'Personal Loan' WHEN best_score >= 70 THEN best_category END AS loan_type,
  CASE WHEN regexp_full_match(replace(replace(loan_amount, '$', ''), ',', ''), '\s*-?[0-9]+\s*') THEN TRY_CAST(regexp_replace(replace(replace(loan_amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS loan_amount,
  loan_term,
  interest_rate,
  loan_purpose,
  loan_to_value_ratio,
  origination_channel,
  loan_officer_id,
  marketing_campaign,
  received_at
FROM (SELECT *, lower(replace(replace(replace(coalesce(loan_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM loan_details) r LEFT JOIN loan_type_scores USING (k)
