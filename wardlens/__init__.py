"""Sepsis screening and ICU analytics on PySpark."""
