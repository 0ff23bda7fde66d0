-- Demographics with whole-dollar income and employment types mapped to four categories
-- (short codes first, then the best partial-ratio category scoring above 70; LCS by dynamic programming).
WITH employment_scores AS (
  SELECT k, ['Full Time', 'Part Time', 'Contractor', 'Self Employed'][list_position(sc, list_max(sc))] AS best_category, list_max(sc) AS best_score
  FROM (SELECT k, [CASE WHEN length(k) < length('Full Time') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Full Time') + 1), lambda j: substr('Full Time', greatest(j, 1), least(length('Full Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Full Time') THEN list_max(list_transform(list_transform(range(2 - length('Full Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Full Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Full Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Full Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Full Time') + 1), lambda k: 0))[-1] / (length('Full Time') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Full Time') + 1), lambda j: substr('Full Time', greatest(j, 1), least(length('Full Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Full Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Full Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Full Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Full Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Full Time') + 1), lambda k: 0))[-1] / (length('Full Time') + length(w))))) END, CASE WHEN length(k) < length('Part Time') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Part Time') + 1), lambda j: substr('Part Time', greatest(j, 1), least(length('Part Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Part Time') THEN list_max(list_transform(list_transform(range(2 - length('Part Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Part Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Part Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Part Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Part Time') + 1), lambda k: 0))[-1] / (length('Part Time') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Part Time') + 1), lambda j: substr('Part Time', greatest(j, 1), least(length('Part Time'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Part Time'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Part Time') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Part Time') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Part Time', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Part Time') + 1), lambda k: 0))[-1] / (length('Part Time') + length(w))))) END, CASE WHEN length(k) < length('Contractor') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Contractor') + 1), lambda j: substr('Contractor', greatest(j, 1), least(length('Contractor'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Contractor') THEN list_max(list_transform(list_transform(range(2 - length('Contractor'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Contractor') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Contractor') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Contractor', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Contractor') + 1), lambda k: 0))[-1] / (length('Contractor') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Contractor') + 1), lambda j: substr('Contractor', greatest(j, 1), least(length('Contractor'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Contractor'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Contractor') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Contractor') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Contractor', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Contractor') + 1), lambda k: 0))[-1] / (length('Contractor') + length(w))))) END, CASE WHEN length(k) < length('Self Employed') THEN list_max(list_transform(list_transform(range(2 - length(k), length('Self Employed') + 1), lambda j: substr('Self Employed', greatest(j, 1), least(length('Self Employed'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))) WHEN length(k) > length('Self Employed') THEN list_max(list_transform(list_transform(range(2 - length('Self Employed'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Self Employed') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Self Employed') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Self Employed', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Self Employed') + 1), lambda k: 0))[-1] / (length('Self Employed') + length(w)))) ELSE greatest(list_max(list_transform(list_transform(range(2 - length(k), length('Self Employed') + 1), lambda j: substr('Self Employed', greatest(j, 1), least(length('Self Employed'), j + length(k) - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length(k) + 1), lambda acc, j: list_append(acc, CASE WHEN substr(k, j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length(k) + 1), lambda k: 0))[-1] / (length(k) + length(w)))), list_max(list_transform(list_transform(range(2 - length('Self Employed'), length(k) + 1), lambda j: substr(k, greatest(j, 1), least(length(k), j + length('Self Employed') - 1) - greatest(j, 1) + 1)), lambda w: 200.0 * list_reduce(list_transform(range(1, length(w) + 1), lambda i: substr(w, i, 1)), lambda prev, c: list_reduce(range(1, length('Self Employed') + 1), lambda acc, j: list_append(acc, CASE WHEN substr('Self Employed', j, 1) = c THEN prev[j] + 1 ELSE greatest(prev[j + 1], acc[j]) END), [0]), list_transform(range(0, length('Self Employed') + 1), lambda k: 0))[-1] / (length('Self Employed') + length(w))))) END] AS sc FROM (SELECT DISTINCT lower(replace(replace(replace(coalesce(employment_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM demographics) d
        WHERE k <> '' AND k NOT IN ('ft', 'pt')) s
)
SELECT
  cust_id,
  age,
  CASE WHEN regexp_full_match(replace(replace(annual_income, '$', ''), ',', ''), '\s*-?[0-9]+\s*') THEN TRY_CAST(regexp_replace(replace(replace(annual_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS annual_income,
  employment_length,
  CASE WHEN r.k = '' THEN NULL WHEN r.k = 'ft' THEN 'Full Time' WHEN r.k = 'pt' THEN 'Part Time' WHEN best_score > 70 THEN best_category END AS employment_type,
  education,
  marital_status,
  num_dependents,
  received_at
FROM (SELECT *, lower(replace(replace(replace(coalesce(employment_type, ''), ' ', ''), '-', ''), '_', '')) AS k FROM demographics) r LEFT JOIN employment_scores USING (k)
