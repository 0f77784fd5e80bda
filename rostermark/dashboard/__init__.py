"""Dashboard measures over the star schema, and the source tables for each visual."""
