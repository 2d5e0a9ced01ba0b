"""End-to-end plans: lazy ``DataFrame -> DataFrame`` pipelines with no I/O."""
