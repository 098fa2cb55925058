"""The analyses, as DataFrame-in, DataFrame-out functions."""
