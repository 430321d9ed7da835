"""Issue and pull-request analytics on Spark, from raw tracker pages to the weekly digest."""

__version__ = "0.1.0"
