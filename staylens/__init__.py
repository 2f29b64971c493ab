"""Hotel revenue analytics on Spark: on-the-books reports over a room-night fact."""

from staylens.params import ReportParams, as_params

__all__ = ["ReportParams", "as_params"]
