"""Tests for :mod:`forecourt.operators`."""
