"""Tests for the scoreline library."""
