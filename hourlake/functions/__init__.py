"""Column expressions for UTC time, strict JSON access, file names and percentages."""
