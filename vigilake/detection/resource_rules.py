"""Row-level rules for the resource inventory."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import RESOURCE_RULES, ResourceRule
from vigilake.schemas import UNKNOWN


def violates_any(rules: Sequence[ResourceRule] = RESOURCE_RULES) -> Column:
    return reduce(or_, (rule.broken() for rule in rules))


def evaluate_resource_rules(
    resources_df: DataFrame,
    rules: Sequence[ResourceRule] = RESOURCE_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one finding per row and violated rule, with the passthrough columns in `keep` first.

    The inventory is scanned once with no shuffle, regardless of the number of rules. A null in a
    checked column is not a violation.
    """
    resource_id = F.coalesce("resource_id", F.lit(UNKNOWN))
    resource_type = F.coalesce("resource_type", F.lit(UNKNOWN))
    finding_exprs = [
        F.when(
            rule.broken(),
            F.struct(*rule.finding(resource_id, id=resource_id, type=resource_type)),
        )
        for rule in rules
    ]
    return (
        resources_df.where(violates_any(rules))
        .select(*keep, F.explode(F.array(*finding_exprs)).alias("finding"))
        .where(F.col("finding").isNotNull())
        .select(*keep, "finding.*")
    )
