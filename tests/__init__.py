"""Tests of the brooklet library."""
