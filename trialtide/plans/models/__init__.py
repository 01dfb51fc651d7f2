"""Statistical models of results reporting, and classifiers that assist manual screening."""
