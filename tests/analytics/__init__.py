"""Tests for :mod:`forecourt.analytics`."""
