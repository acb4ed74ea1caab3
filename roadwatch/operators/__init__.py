"""DataFrame -> DataFrame building blocks of the alert jobs."""
