"""Tests that compare the corpus operators with brute-force implementations on synthetic rows."""
