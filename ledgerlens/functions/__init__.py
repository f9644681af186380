"""Column helpers: exact ratios and rounding, calendar arithmetic, distributed ranks, partitions by rows."""

from ledgerlens.functions.metrics import (count_where, month_diff, month_start, pct, ratio_money,
                                          round_half_up, round_ratio)
from ledgerlens.functions.partitioning import deal
from ledgerlens.functions.ranking import bin_by_rank, global_rank, ntile_ends, quantile_ends

__all__ = ["bin_by_rank", "count_where", "deal", "global_rank", "month_diff", "month_start", "ntile_ends", "pct",
           "quantile_ends", "ratio_money", "round_half_up", "round_ratio"]
