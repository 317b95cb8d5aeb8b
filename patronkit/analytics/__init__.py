"""Buyer audiences, scorecards and lifecycle reports, with guest orders attributed to accounts."""
