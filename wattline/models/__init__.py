"""Models trained on readings and run logs, each evaluated on a held-out test set."""
