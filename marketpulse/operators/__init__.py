"""DataFrame -> DataFrame building blocks of the analytics jobs."""
