"""Ready-to-run jobs over a folder of raw tables, warehouse builds and reference SQL."""
