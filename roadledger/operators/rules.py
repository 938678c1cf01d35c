"""Row-level validation against named data quality rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode_outer, struct, when

from roadledger.functions.names import ColumnOrName, column


class Rule(NamedTuple):
    """A validation rule: a `problem` label, a violation condition (null passes) and the value to report."""

    problem: str
    broken: Column
    value: ColumnOrName


def parse_failure_rule(problem: str, name: str, parsed: Column) -> Rule:
    """Build a rule that flags non-null strings whose `parsed` value is null."""
    return Rule(problem, column(name).isNotNull() & parsed.isNull(), name)


def find_violations(
    df: DataFrame, rules: Sequence[Rule], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per violation with `id_cols`, `problem` and the offending `value`, in a single pass."""
    violations = (
        when(rule.broken, struct(column(rule.value).cast("string").alias("value")))
        for rule in rules
    )
    return (
        df.select(*id_cols, array(*violations).alias("findings"))
        .select(*id_cols, posexplode_outer("findings").alias("rule", "finding"))
        .filter(col("finding").isNotNull())
        .select(
            *id_cols,
            lit([rule.problem for rule in rules])[col("rule")].alias("problem"),
            "finding.value"
        )
    )
