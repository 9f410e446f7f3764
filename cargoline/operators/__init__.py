"""DataFrame operators: cleaning, profiling, warehouse, validation, reports and models."""
