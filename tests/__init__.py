"""Tests for the starcast library."""
