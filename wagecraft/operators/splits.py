"""Cross-validation folds and holdout splits."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

FOLD = "fold"
HELD_OUT = "held_out"
FOLDS = 5


def contiguous_fold(position: Column, total: int, num_folds: int = FOLDS) -> Column:
    """Assign contiguous folds by position; the first ``total % num_folds`` get one extra row."""
    fold_size, remainder = divmod(total, num_folds)
    starts = [fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)]
    return sum(((position >= start).cast("int") for start in starts), lit(0))


def hashed_fold(key: Column, num_folds: int = FOLDS, seed: int = 0) -> Column:
    """Assign folds by key hash. Needs no sort, ignores file order and never splits a key."""
    return pmod(xxhash64(lit(seed), key), num_folds).cast("int")


def is_in_tail(position: Column, total: int, fraction: float = 0.1) -> Column:
    """Return true for the last ``fraction`` of ``total`` positions, rounded up to whole rows."""
    return position >= math.floor(total * (1 - Fraction(str(fraction))))
