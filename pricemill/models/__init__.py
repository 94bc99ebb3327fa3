"""Models trained on the stored tables. All of them are deterministic across runs."""
