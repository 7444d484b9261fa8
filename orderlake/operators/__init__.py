"""DataFrame building blocks shared by the reports and the batch and streaming jobs."""
