"""Data profiles of the main tables, for review before cleaning or modelling."""
