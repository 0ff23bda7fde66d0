-- Geographic rows as read back from delivered XML or converted CSV files: unchanged.
SELECT
  id,
  state,
  regional_unemployment_rate,
  regional_median_income,
  regional_median_rent,
  housing_price_index,
  cost_of_living_index,
  previous_zip_code,
  received_at
FROM geographic_data
