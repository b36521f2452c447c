"""Multi-step jobs: refresh runs and page reports."""
