"""Data quality checks for database-style constraints. They report every violation instead of failing the job."""
