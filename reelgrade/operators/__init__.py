"""Generic DataFrame operators with no movie-specific logic.

Each operator stays distributed when its input is heavily skewed toward one key, value or duplicate
row. Data collected to the driver is bounded by a constant or by the number of partitions.
"""
