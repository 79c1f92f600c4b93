"""Multi-step lakehouse workflows: layer builds, the nightly run, and fact table merges."""
