"""Input readers with explicit schemas, and output storage for restartable jobs."""
