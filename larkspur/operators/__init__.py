"""Generic DataFrame -> DataFrame operators: deduplication, load replay, upserts,
type-2 history, trailing statistics, as-of matching and data checks."""
