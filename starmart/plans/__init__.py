"""Multi-job pipelines: the nightly close and the full refresh."""
