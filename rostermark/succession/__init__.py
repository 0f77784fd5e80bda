"""Succession planning: upcoming retirements, coverage gaps and successor candidates."""
