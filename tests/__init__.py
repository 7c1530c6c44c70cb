"""Tests for the library. All names, addresses and sales in the test data are synthetic."""
