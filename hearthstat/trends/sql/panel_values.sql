SELECT *, year(date)::INTEGER AS year FROM price_panel WHERE isfinite(value)
