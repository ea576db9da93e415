"""DataFrame-to-DataFrame operators. Each takes and returns lazy DataFrames,
so it can be chained with ``DataFrame.transform``."""
