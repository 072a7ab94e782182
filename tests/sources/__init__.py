"""Tests for :mod:`forecourt.sources`."""
