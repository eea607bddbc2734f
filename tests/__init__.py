"""Library test suite. Requires TEST_DATA_DIR to point to the sample data folder."""
