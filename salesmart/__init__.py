"""salesmart: invoice-line loading, marts, dashboards and source monitoring on Spark."""

__version__ = "0.1.0"
