"""Multi-step jobs: loading, publishing, the checked build, incremental maintenance."""
