"""Complete jobs: read the input tables, run the operators, write and return results."""
