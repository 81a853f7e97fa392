"""Batch jobs that read input paths, apply the plans and write to an output directory."""
