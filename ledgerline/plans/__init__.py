"""Table models and jobs: raw, staging, marts, refresh runs and reports."""
