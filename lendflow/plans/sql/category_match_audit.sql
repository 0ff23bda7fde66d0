-- Every distinct raw employment type and loan type with its match key, best category, score and result.
SELECT 'employment_type' AS domain, raw_value, rows, match_key,
  CASE WHEN match_key <> '' AND match_key NOT IN ('ft', 'pt') THEN ['Full Time', 'Part Time', 'Contractor', 'Self Employed'][list_position(sc, list_max(sc))] END AS best_category,
  CASE WHEN match_key <> '' AND match_key NOT IN ('ft', 'pt') THEN list_max(sc) END AS best_score,
  CASE WHEN match_key = '' THEN NULL WHEN match_key = 'ft' THEN 'Full Time' WHEN match_key = 'pt' THEN 'Part Time' WHEN list_max(sc) > 70 THEN ['Full Time', 'Part Time', 'Contractor', 'Self Employed'][list_position(sc, list_max(sc))] END AS result
FROM (SELECT raw_value, rows, match_key, CASE WHEN match_key <> '' AND match_key NOT IN ('ft', 'pt') THEN [CASE WHEN length(match_key) < length('Full Time') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Full Time') + 1), lambda j: substr('Full Time', greatest(j, 1), least(length('Full Time'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Full Time') THEN list_max(list_transform(list_transform(range(2 - length('Full Time'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Full Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Full Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Full Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Full Time') + 1), lambda k: 0))[-1] / (length('Full Time') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Full Time') + 1), lambda j: substr('Full Time', greatest(j, 1), least(length('Full Time'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Full Time'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Full Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Full Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Full Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Full Time') + 1), lambda k: 0))[-1] / (length('Full Time') + length(w))))) END, CASE WHEN length(match_key) < length('Part Time') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Part Time') + 1), lambda j: substr('Part Time', greatest(j, 1), least(length('Part Time'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Part Time') THEN list_max(list_transform(list_transform(range(2 - length('Part Time'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Part Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Part Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Part Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Part Time') + 1), lambda k: 0))[-1] / (length('Part Time') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Part Time') + 1), lambda j: substr('Part Time', greatest(j, 1), least(length('Part Time'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Part Time'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Part Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Part Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Part Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Part Time') + 1), lambda k: 0))[-1] / (length('Part Time') + length(w))))) END, CASE WHEN length(match_key) < length('Contractor') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Contractor') + 1), lambda j: substr('Contractor', greatest(j, 1), least(length('Contractor'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Contractor') THEN list_max(list_transform(list_transform(range(2 - length('Contractor'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Contractor') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Contractor') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Contractor', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Contractor') + 1), lambda k: 0))[-1] / (length('Contractor') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Contractor') + 1), lambda j: substr('Contractor', greatest(j, 1), least(length('Contractor'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Contractor'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Contractor') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Contractor') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Contractor', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Contractor') + 1), lambda k: 0))[-1] / (length('Contractor') + length(w))))) END, CASE WHEN length(match_key) < length('Self Employed') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Self Employed') + 1), lambda j: substr('Self Employed', greatest(j, 1), least(length('Self Employed'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Self Employed') THEN list_max(list_transform(list_transform(range(2 - length('Self Employed'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Self Employed') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Self Employed') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Self Employed', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Self Employed') + 1), lambda k: 0))[-1] / (length('Self Employed') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Self Employed') + 1), lambda j: substr('Self Employed', greatest(j, 1), least(length('Self Employed'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Self Employed'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Self Employed') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Self Employed') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Self Employed', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Self Employed') + 1), lambda k: 0))[-1] / (length('Self Employed') + length(w))))) END] END AS sc
      FROM (SELECT employment_type AS raw_value, count(*) AS rows, lower(replace(replace(replace(coalesce(employment_type, ''), ' ', ''), '-', ''), '_', '')) AS match_key FROM demographics GROUP BY employment_type) g) s
UNION ALL
SELECT 'loan_type' AS domain, raw_value, rows, match_key,
  CASE WHEN match_key <> '' AND match_key NOT IN ('cc', 'hl', 'pl') THEN ['Credit Card', 'Home Loan', 'Mortgage', 'Personal Loan'][list_position(sc, list_max(sc))] END AS best_category,
  CASE WHEN match_key <> '' AND match_key NOT IN ('cc', 'hl', 'pl') THEN list_max(sc) END AS best_score,
  CASE WHEN match_key = '' THEN NULL WHEN match_key = 'cc' THEN 'Credit Card' WHEN match_key = 'hl' THEN 'Home Loan' WHEN match_key = 'pl' THEN 'Personal Loan' WHEN list_max(sc) >= 70 THEN ['Credit Card', 'Home Loan', 'Mortgage', 'Personal Loan'][list_position(sc, list_max(sc))] END AS result
FROM (SELECT raw_value, rows, match_key, CASE WHEN match_key <> '' AND match_key NOT IN ('cc', 'hl', 'pl') THEN [CASE WHEN length(match_key) < length('Credit Card') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Credit Card') + 1), lambda j: substr('Credit Card', greatest(j, 1), least(length('Credit Card'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Credit Card') THEN list_max(list_transform(list_transform(range(2 - length('Credit Card'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Credit Card') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Credit Card') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Credit Card', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Credit Card') + 1), lambda k: 0))[-1] / (length('Credit Card') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Credit Card') + 1), lambda j: substr('Credit Card', greatest(j, 1), least(length('Credit Card'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Credit Card'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Credit Card') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Credit Card') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Credit Card', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Credit Card') + 1), lambda k: 0))[-1] / (length('Credit Card') + length(w))))) END, CASE WHEN length(match_key) < length('Home Loan') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Home Loan') + 1), lambda j: substr('Home Loan', greatest(j, 1), least(length('Home Loan'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Home Loan') THEN list_max(list_transform(list_transform(range(2 - length('Home Loan'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Home Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Home Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Home Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Home Loan') + 1), lambda k: 0))[-1] / (length('Home Loan') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Home Loan') + 1), lambda j: substr('Home Loan', greatest(j, 1), least(length('Home Loan'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Home Loan'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Home Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Home Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Home Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Home Loan') + 1), lambda k: 0))[-1] / (length('Home Loan') + length(w))))) END, CASE WHEN length(match_key) < length('Mortgage') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Mortgage') + 1), lambda j: substr('Mortgage', greatest(j, 1), least(length('Mortgage'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Mortgage') THEN list_max(list_transform(list_transform(range(2 - length('Mortgage'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Mortgage') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Mortgage') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Mortgage', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Mortgage') + 1), lambda k: 0))[-1] / (length('Mortgage') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Mortgage') + 1), lambda j: substr('Mortgage', greatest(j, 1), least(length('Mortgage'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Mortgage'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Mortgage') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Mortgage') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Mortgage', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Mortgage') + 1), lambda k: 0))[-1] / (length('Mortgage') + length(w))))) END, CASE WHEN length(match_key) < length('Personal Loan') THEN list_max(list_transform(list_transform(range(2 - length(match_key), length('Personal Loan') + 1), lambda j: substr('Personal Loan', greatest(j, 1), least(length('Personal Loan'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))) WHEN length(match_key) > length('Personal Loan') THEN list_max(list_transform(list_transform(range(2 - length('Personal Loan'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Personal Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Personal Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Personal Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Personal Loan') + 1), lambda k: 0))[-1] / (length('Personal Loan') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(match_key), length('Personal Loan') + 1), lambda j: substr('Personal Loan', greatest(j, 1), least(length('Personal Loan'), j + length(match_key) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(match_key) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(match_key, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(match_key) + 1), lambda k: 0))[-1] / (length(match_key) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Personal Loan'), length(match_key) + 1), lambda j: substr(match_key, greatest(j, 1), least(length(match_key), j + length('Personal Loan') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Personal Loan') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Personal Loan', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Personal Loan') + 1), lambda k: 0))[-1] / (length('Personal Loan') + length(w))))) END] END AS sc
      FROM (SELECT loan_type AS raw_value, count(*) AS rows, lower(replace(replace(replace(coalesce(loan_type, ''), ' ', ''), '-', ''), '_', '')) AS match_key FROM loan_details GROUP BY loan_type) g) s
