"""DataFrame-to-DataFrame operators of the correction, collection, audit and release jobs."""
