"""Price time series per indicator and region: gaps, anomalies, seasonality and forecasts.

Every job first aggregates the observations to one price level per series and month or year. This
step uses map-side aggregation and bounds each series to at most one row per month, regardless of
its observation count. Window functions and per-series models run only on the aggregated data.
"""
