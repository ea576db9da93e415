"""End-to-end jobs: each query function takes (spark, folder of input tables)
and returns the result DataFrame; the ``jobs`` module writes tables."""
