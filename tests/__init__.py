"""Tests for the flawmill package."""
