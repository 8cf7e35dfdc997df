"""Reusable DataFrame operators: version choice, branch joins and landed pages."""
