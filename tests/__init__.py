"""Tests of the summit library."""
