"""Multi-step jobs: the preflight report, staging, publishing and the whole pass."""
