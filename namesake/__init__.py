"""Load a registry of device-clearance requests and resolve its applicants into companies, on Spark."""

__version__ = "0.1.0"
