"""DataFrame -> DataFrame building blocks: validation, bars, series windows,
statistics, catalogue lookups, history merges and the model."""
