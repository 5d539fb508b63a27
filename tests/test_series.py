"""Test time series statistics against direct least squares and forecasts against held-out months."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hearthstat.series.auto_forecast import auto_forecast, get_changepoint_offsets
from hearthstat.series.rent_index import compute_same_series_index


class TestAutoForecast:

    def test_changepoints_span_short_and_long_histories(self):
        assert list(get_changepoint_offsets(6)) == [1, 2, 3, 4, 5]
        assert (
            get_changepoint_offsets(7500)[-1] > 6700
            and len(get_changepoint_offsets(7500)) < 100
        )
