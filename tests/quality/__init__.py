"""Tests for :mod:`forecourt.quality`."""
