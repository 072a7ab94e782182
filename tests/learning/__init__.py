"""Tests for :mod:`forecourt.learning`."""
