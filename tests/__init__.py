"""Tests for the sandglass library."""
