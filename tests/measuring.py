"""Helpers for inspecting shuffles and joins in Spark query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, with one operator per line."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def get_max_shuffle_partitions(plan: str, *keys: str) -> int:
    """Return the largest explicit partition count for a shuffle on exactly ``keys``, or 0 if ``plan`` sets none."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM", plan
            ),
        ),
        default=0,
    )


def get_filter_join_strategies(plan: str) -> set[str]:
    """Return the join strategies used for left semi and left anti joins in ``plan``."""
    return set(re.findall(r"(\w+Join) .*Left(?:Semi|Anti)", plan))


def count_shuffles(df: DataFrame, *patterns: str) -> int:
    """Count the shuffles in the plan of ``df`` that have an input column matching each of ``patterns``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return sum(
        all(re.search(f"({pattern})#", columns) for pattern in patterns)
        for columns in exchange_inputs
    )
