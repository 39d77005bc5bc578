"""Jobs: each reads the raw input tables under a folder, composes operators, writes its
published tables where the job has write steps, and returns its result DataFrame."""
