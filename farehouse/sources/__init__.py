"""Data sources: feeds, their monthly batches and the source file directory."""
