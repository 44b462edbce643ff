"""End-to-end jobs: the master build, detection and evaluation."""
