"""Pure DataFrame operators: landing, market flattening, staging, cleaning, publishing, checks."""
