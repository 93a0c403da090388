"""Analyses of patients, shifts and observed conversations."""
