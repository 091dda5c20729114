"""Reusable DataFrame operators behind the jobs in :mod:`cairn.plans`."""
