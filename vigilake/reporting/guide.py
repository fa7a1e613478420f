"""Remediation advice for findings, looked up in the rule guide table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.detection import catalog
from vigilake.operators.joins import BROADCAST_LIMIT_BYTES
from vigilake.schemas import TABLE_SCHEMAS
from vigilake.workspace import checkpoint

PRIORITIES = ("Immediate", "Urgent", "High", "Medium")

# Maps each rule to (priority, immediate action, risk description, long-term fix).
_DEFAULT_ADVICE = {
    catalog.PUBLIC_STORAGE: (
        "Immediate",
        "Block public access, then check what was fetched or changed.",
        "The data needs no credentials to reach.",
        "Block public access for the whole account and share through signed links.",
    ),
    catalog.OPEN_SSH: (
        "Immediate",
        "Close port 22 to all but known networks.",
        "A single weak key or password gives a stranger a shell.",
        "Reach machines through a bastion or a session service.",
    ),
    catalog.OVERPRIVILEGED_ROLE: (
        "High",
        "Replace the admin policy with the permissions that the log shows in use.",
        "Whoever takes this resource takes the account with it.",
        "Make admin rights temporary and subject to approval.",
    ),
    catalog.NO_ENCRYPTION: (
        "High",
        "Move the data to encrypted storage, sensitive data first.",
        "A leaked disk, snapshot or backup can be read as it is.",
        "Turn encryption on by default and refuse unencrypted writes.",
    ),
    catalog.BRUTE_FORCE: (
        "Urgent",
        "Check whether a login followed, and reset the password if so.",
        "Someone is guessing this user's password.",
        "Require a second factor and limit the rate of attempts.",
    ),
    catalog.SUSPICIOUS_IP: (
        "Immediate",
        "End the user's sessions, replace the credentials and audit the later calls.",
        "The credentials are probably in more than one pair of hands.",
        "Require a second factor and allow logins from known networks only.",
    ),
    catalog.ADMIN_OVERUSE: (
        "Urgent",
        "Account for every busy session of the admin account.",
        "Misuse hides among the routine work of a shared account.",
        "Give people their own accounts and keep this one for emergencies.",
    ),
    catalog.MONITORING_DISABLED: (
        "Medium",
        "Turn detailed monitoring on, starting with machines that have other findings.",
        "Abuse of the machine shows late or not at all.",
        "Turn it on in the launch templates.",
    ),
}


def default_guide(spark: SparkSession) -> DataFrame:
    """Return the built-in rule guide, for teams that do not maintain their own."""
    rows = [(rule.name, *advice) for rule, advice in _DEFAULT_ADVICE.items()]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["rule_guide"])


def with_advice(df: DataFrame, guide: DataFrame, *columns: str) -> DataFrame:
    """Left join the guide's `columns` on `rule`; they are null for rules missing from the guide.

    The guide has one row per rule and is broadcast, so the row order of `df` is preserved.
    """
    advice = checkpoint(guide.select("rule", *columns))
    if advice.size > BROADCAST_LIMIT_BYTES:
        raise ValueError(
            f"A rule guide of {advice.size} bytes cannot be one row per rule."
        )
    return df.join(F.broadcast(advice.frame), "rule", "left").select(
        *df.columns, *columns
    )


def priority_order() -> Column:
    """Map `priority` to a sort key from 1 (highest) to 4, or null if it is unrecognized."""
    return F.nullifzero(
        F.array_position(F.lit(list(PRIORITIES)), F.col("priority")).cast("int")
    )


def remediation_plan(findings: DataFrame, guide: DataFrame) -> DataFrame:
    """Return each triggered rule's finding count, affected entity count, priority and fix."""
    rule_counts = findings.groupBy("rule", "severity").agg(
        F.count("*").alias("findings"),
        F.count_distinct("resource_id").alias("affected"),
    )
    return rule_counts.join(guide, "rule", "left").select(
        *rule_counts.columns,
        "priority",
        priority_order().alias("priority_order"),
        "recommended_fix",
    )
