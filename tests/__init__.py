"""Tests for the kerbsight library."""
