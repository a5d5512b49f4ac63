"""Batch jobs: each reads tables from a source store and publishes to a target store, which may be the same one."""
