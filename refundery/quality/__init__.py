"""Data profiling and quality checks that catch problems in the layers before the data is served."""
