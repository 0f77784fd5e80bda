"""Skill extraction from text, and analysis of employee skills and market demand."""
