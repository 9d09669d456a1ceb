"""Tests for the payments lake."""
