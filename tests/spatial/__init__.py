"""Tests for :mod:`forecourt.spatial`."""
