"""Test suite for the library. TEST_DATA_DIR must point to the folder containing the sample tables."""
