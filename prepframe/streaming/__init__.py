"""Row-level preparation applied to streaming DataFrames.

The batch operators split into two kinds.  Fitting ones (medians, modes,
fences, quantiles, correlations) need the whole table; row-level ones (rule
checks, fills from already fitted statistics, clamping, log and derived
features) look at one row at a time.  A stream is prepared by fitting on a
batch table and applying the fitted statistics to each micro-batch as a
stream-static broadcast join, so no state is kept between micro-batches.
"""

from prepframe.streaming.rows import apply_fills, apply_clamps, rule_flags, stream_table

__all__ = ["apply_fills", "apply_clamps", "rule_flags", "stream_table"]
