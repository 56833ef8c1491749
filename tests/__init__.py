"""Tests for the cohortcast library."""
