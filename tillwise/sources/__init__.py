"""Read input tables and persist results so that interrupted jobs can resume."""
