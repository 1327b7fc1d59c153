"""Tests for the acerto library."""
