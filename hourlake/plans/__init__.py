"""Daily pipeline jobs, from landing to validated marts, and table maintenance jobs."""
