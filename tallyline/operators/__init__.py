"""Reusable DataFrame operators the analyses are built from."""

from tallyline.operators.aggregates import count_by, time_span
from tallyline.operators.joins import anti_join_values, semi_join_values
from tallyline.operators.prefix import preceding_max
from tallyline.operators.projection import evaluate_once
from tallyline.operators.ranking import competition_rank
from tallyline.operators.sampling import bernoulli_sample, clamp_fraction, keyed_sample
from tallyline.operators.stats import STAT_NAMES, integer_stats, real_stats
from tallyline.operators.topn import top_n

__all__ = [
    "STAT_NAMES",
    "anti_join_values",
    "bernoulli_sample",
    "clamp_fraction",
    "competition_rank",
    "count_by",
    "evaluate_once",
    "integer_stats",
    "keyed_sample",
    "preceding_max",
    "real_stats",
    "semi_join_values",
    "time_span",
    "top_n",
]
