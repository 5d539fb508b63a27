"""MLlib models that predict prices from location and population features.

Features are constant within a series, so rows are pre-aggregated into sufficient statistics
(tallies) before fitting. Least squares on these aggregates, weighted by row count, is equivalent
to least squares on the raw rows. Observations are scanned once, and the cost of a training
iteration does not depend on how many there are. Only the random forest needs row-level data,
because its trees bootstrap individual rows.
"""
