"""The daily jobs and the dashboard datasets, composed from the operators.

``catalog`` runs each dataset over a folder of Parquet tables.
"""
