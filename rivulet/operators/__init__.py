"""The jobs, as ``DataFrame -> DataFrame`` functions that work on batch and streaming inputs alike."""
