"""Tests for :mod:`forecourt.plans`."""
