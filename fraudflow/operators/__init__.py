"""DataFrame operators of the fraud loop. Each takes and returns DataFrames and works in batch and,
where noted, on streams."""
