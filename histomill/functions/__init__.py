"""Row-level building blocks: Spark SQL expressions, and numpy kernels that run inside tasks."""
