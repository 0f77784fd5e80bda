"""Multi-step batch pipelines that read, transform and write tables."""
