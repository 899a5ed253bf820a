"""Licence detection using ordered signature rules. The entry point is `scan`; the rules are in signatures.txt."""
