"""Incremental jobs over tables that grow: lesson intake and invoice totals."""
