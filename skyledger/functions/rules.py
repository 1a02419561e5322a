"""Named row-level validation rules, used for both source rows and quality records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each violation name to the SQL condition a valid row must satisfy, in reporting order.
# A condition that evaluates to null counts as a violation.
Rules = Mapping[str, str]


def passes_all_rules(rules: Rules) -> Column:
    """Return a filter condition for rows that pass every rule."""
    return F.expr(_conjunction(rules))


def violates_any_rule(rules: Rules) -> Column:
    """Return true for exactly the rows that ``passes_all_rules`` filters out. The result is never null."""
    return F.expr(f"({_conjunction(rules)}) IS NOT TRUE")


def violated_rules(rules: Rules) -> Column:
    """Return the names of all rules a row violates, in order."""
    return F.expr(f"array_compact(array({_violations_sql(rules)}))")


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if it passes them all."""
    return F.expr(f"coalesce({_violations_sql(rules)})")


def exclude_from_codegen(condition: Column) -> Column:
    """Return an equivalent condition that is excluded from whole-stage code generation.

    The JVM does not JIT-compile methods over 8,000 bytes, a limit that many rules on a wide row exceed. An
    operator containing a lambda is compiled separately and split into as many methods as needed.
    """
    return condition & F.expr("exists(array(1), one -> true)")


def _conjunction(rules: Rules) -> str:
    return " AND ".join(f"({condition})" for condition in rules.values())


def _violations_sql(rules: Rules) -> str:
    return ", ".join(
        f"if({condition}, NULL, '{violation}')"
        for violation, condition in rules.items()
    )
