"""Generic DataFrame operators for keyed time series."""
