"""Licence-audit roll-up of database option usage over an inventory of databases,
VMs, physical hosts and clusters, built as Spark DataFrame jobs."""

__version__ = "0.1.0"
