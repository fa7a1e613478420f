"""Investigate suspicious activity: initial access, post-compromise actions and lateral movement."""
