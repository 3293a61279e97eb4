"""Audits, additional reports, alternative attribution models and journey statistics."""
