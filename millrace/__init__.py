"""Layered batch and streaming tables on plain PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` and ``sinks`` the
readers and writers, ``streaming`` the flows that connect them, and ``plans`` complete jobs built from these parts.
"""

__version__ = "0.1.0"
