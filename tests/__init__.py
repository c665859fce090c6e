"""Tests of the contrail library."""
