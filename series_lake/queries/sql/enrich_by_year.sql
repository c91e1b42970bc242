SELECT series_id, period, year, value, population FROM observations LEFT JOIN yearly_population USING (year)
