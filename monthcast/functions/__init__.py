"""Numerical helpers used inside grouped jobs: distributions, unit-root tests, solvers."""
