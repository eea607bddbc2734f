"""A Spark sales warehouse: builds a validated star schema and reports from CRM and ERP files."""

__version__ = "0.1.0"
