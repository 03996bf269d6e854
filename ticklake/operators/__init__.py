"""DataFrame transformations with no table I/O, shared by batch and streaming jobs."""
