"""Jobs composed from the operators: full build, updates and ready-to-run queries."""
