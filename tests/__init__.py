"""Library tests. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""
