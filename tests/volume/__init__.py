"""Tests for the shuffle volume and intermediate storage used by operators."""
