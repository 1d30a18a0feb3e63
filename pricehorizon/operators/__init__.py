"""DataFrame transformations over multiple keyed time series."""
