"""Rule definitions: names, severities, conditions, thresholds and reason templates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilake.functions.text import format_template

SEVERITIES = ("HIGH", "MEDIUM", "LOW")

# The resource_id of a user-level finding is this prefix followed by the user name.
USER_PREFIX = "user:"


@dataclass(frozen=True)
class Thresholds:
    """Minimum counts that trigger the activity rules, and their window durations."""

    failures: int = 5
    failure_minutes: int = 5
    addresses: int = 2
    address_minutes: int = 30
    admin_calls: int = 5

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError(f"Counts and windows must be at least 1: {self}")


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    reason: str

    def finding(
        self, resource_id: Column, **template_args: Column | int
    ) -> list[Column]:
        """Build the four finding columns for `resource_id`, formatting the reason with `template_args`."""
        return [
            F.lit(self.severity).alias("severity"),
            F.lit(self.name).alias("rule"),
            resource_id.alias("resource_id"),
            format_template(self.reason, **template_args).alias("reason"),
        ]


@dataclass(frozen=True)
class ResourceRule(Rule):
    """A row-level resource rule. Its reason template may use `{id}` and `{type}`."""

    key: str
    condition: str

    def broken(self) -> Column:
        return F.expr(self.condition)


# Keep names, severities and reasons stable: report consumers match on these exact strings.
PUBLIC_STORAGE = ResourceRule(
    "Public Storage",
    "HIGH",
    "S3 bucket {id} has public access enabled. "
    "Anyone on the internet can read or write its contents.",
    key="public_storage",
    condition="resource_type = 'S3' AND public_access",
)
OPEN_SSH = ResourceRule(
    "Open SSH Port",
    "HIGH",
    "EC2 instance {id} has port 22 (SSH) open to the public. "
    "This allows brute-force and credential-stuffing attacks directly on the server.",
    key="open_ssh",
    condition="resource_type = 'EC2' AND port_open = 22 AND public_access",
)
OVERPRIVILEGED_ROLE = ResourceRule(
    "Over-Privileged Role",
    "MEDIUM",
    "Resource {id} ({type}) is assigned the 'admin' role. "
    "Violates least-privilege principle — use scoped roles instead.",
    key="overprivileged_role",
    condition="iam_role = 'admin'",
)
NO_ENCRYPTION = ResourceRule(
    "No Encryption",
    "MEDIUM",
    "Resource {id} ({type}) has encryption disabled. "
    "Data at rest is exposed if storage is compromised.",
    key="no_encryption",
    condition="NOT encryption",
)
BRUTE_FORCE = Rule(
    "Brute Force Attempt",
    "HIGH",
    "User '{user_name}' had {failures} failed login attempts, with {least}+ failures within a "
    "{minutes}-minute window. Possible brute-force attack.",
)
SUSPICIOUS_IP = Rule(
    "Suspicious IP Behaviour",
    "HIGH",
    "User '{user_name}' logged in from {addresses} distinct IPs within {minutes} minutes: "
    "{address_list}. Possible credential compromise or account sharing.",
)
ADMIN_OVERUSE = Rule(
    "Admin Overuse",
    "MEDIUM",
    "Admin account performed {calls} action on {event_date}. "
    "High admin activity may indicate privilege misuse or a compromised account.",
)
MONITORING_DISABLED = ResourceRule(
    "Monitoring Disabled",
    "LOW",
    "EC2 instance {id} has CloudWatch detailed monitoring disabled. "
    "Reduced metric visibility hampers incident detection and response.",
    key="monitoring_disabled",
    condition="resource_type = 'EC2' AND NOT monitoring_enabled",
)

# Defines the sort order of rules within each severity in reports.
RULES = (
    PUBLIC_STORAGE,
    OPEN_SSH,
    OVERPRIVILEGED_ROLE,
    NO_ENCRYPTION,
    BRUTE_FORCE,
    SUSPICIOUS_IP,
    ADMIN_OVERUSE,
    MONITORING_DISABLED,
)
RESOURCE_RULES = tuple(rule for rule in RULES if isinstance(rule, ResourceRule))


def severity_order() -> Column:
    """Return the sort key: 0 for HIGH, 1 for MEDIUM, 2 for LOW. Unknown severities sort last."""
    return _index_of(list(SEVERITIES), "severity")


def rule_order() -> Column:
    """Return the index of `rule` in `RULES` as a sort key. Unknown rules sort last."""
    return _index_of([rule.name for rule in RULES], "rule")


def _index_of(values: list[str], column: str) -> Column:
    position = F.array_position(F.lit(values), F.col(column))
    return F.when(position > 0, position - 1).otherwise(len(values)).cast("int")
