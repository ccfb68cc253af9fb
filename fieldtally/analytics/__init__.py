"""Audits and analyses that supplement the monthly report."""
