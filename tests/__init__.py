"""Tests for orderlake."""
