"""Distributed primitives that stay parallel under heavy key skew.

This package contains no trip-specific logic.
"""
