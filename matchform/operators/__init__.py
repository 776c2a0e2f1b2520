"""DataFrame-to-DataFrame stages of the pipeline."""
