"""Dashboard metrics: price levels by place and period, price growth, and rental market analysis."""
