"""DataFrame-level pipelines built from the operators."""
