"""DataFrame transformations shared by the batch jobs, streams, marts and models."""
