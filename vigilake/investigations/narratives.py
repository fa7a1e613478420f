"""Build breach scenario narratives from findings, timelines and resource configuration.

Individual findings understate the risk when they can be chained. Three attack paths are reported,
each once per originating user, instance or role:

* `account_takeover`: a likely takeover, privilege escalation, then data access or a backdoor;
* `ssh_to_control_plane`: an instance with SSH open to the internet and admin privileges;
* `supply_chain`: a deployment role with admin privileges, its users, and backdoors they created.

Counts in a narrative aggregate all the evidence; named users and resources may be single examples.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection import catalog
from vigilake.detection.activity_rules import find_brute_forced_users
from vigilake.detection.catalog import DEFAULT_THRESHOLDS, Rule, Thresholds
from vigilake.functions.calls import (
    action_in,
    failed,
    is_login,
    all_not_null,
    has_specific_resource,
    is_attributed_change,
)
from vigilake.functions.text import format_template
from vigilake.ingest.resources import flatten_instances, flatten_roles
from vigilake.investigations import aftermath, persistence
from vigilake.investigations.logins import find_account_takeovers
from vigilake.operators.joins import lookup_join
from vigilake.posture.network import world_open_ssh
from vigilake.posture.usage import resource_profiles
from vigilake.reporting.guide import priority_order, with_advice
from vigilake.sources.tables import write_text
from vigilake.workspace import materialize

# Matches role names that indicate use by a build or release pipeline.
DEPLOYMENT_ROLE_PATTERN = (
    r"(?i)(?<![a-z])(ci|cd|cicd|build(er)?|deploy\w*|pipeline|release|runner)(?![a-z])"
)

# A scenario step: (condition, sentence template, associated rule).
AttackStep = tuple[Column, str, Rule | None]


def scenarios(
    records: DataFrame,
    buckets: DataFrame,
    instances: DataFrame,
    roles: DataFrame,
    rule_guide: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build one row per `scenario` and `subject` from raw audit records and raw resources.

    `narrative` lists the numbered `steps` and `rules` names the associated rules. `evidence` is
    `observed` if the log shows likely attacker activity on the path, starting at `observed_at`,
    and `possible` otherwise. `priority` and `recommended_fix` apply to `entry_rule`, the rule
    for the path's entry point.
    """
    log = persistence.build_log_with_policies(records)
    auth_events = materialize(
        log.where(failed() | is_login() | action_in("AssumeRole"))
    )
    takeovers = materialize(find_account_takeovers(auth_events, thresholds))
    post_takeover_calls = materialize(
        aftermath.get_post_takeover_calls(log, takeovers).select(*log.columns)
    )
    all_scenarios = reduce(
        DataFrame.unionByName,
        [
            _build_takeover_scenarios(takeovers, post_takeover_calls, roles, buckets),
            _build_ssh_scenarios(instances, post_takeover_calls),
            _build_supply_chain_scenarios(
                roles, log, auth_events, post_takeover_calls, thresholds
            ),
        ],
    )
    enriched_scenarios = with_advice(
        all_scenarios, rule_guide, "priority", "recommended_fix"
    )
    return enriched_scenarios.withColumnRenamed("rule", "entry_rule")


def write_scenarios(scenarios_df: DataFrame, path: str) -> None:
    """Write `scenarios` output as Markdown part files, observed ones first, then by priority."""
    markdown = F.concat_ws(
        "\n\n",
        format_template("## {scenario}: {subject} ({evidence})"),
        "narrative",
        format_template("**{priority}:** {recommended_fix}"),
    )
    sort_keys = [
        "evidence",
        priority_order().asc_nulls_last(),
        F.desc("steps"),
        "scenario",
        "subject",
    ]
    write_text(
        scenarios_df.orderBy(*sort_keys).select(F.concat(markdown, F.lit("\n"))), path
    )


def _build_takeover_scenarios(
    takeovers: DataFrame,
    post_takeover_calls: DataFrame,
    roles: DataFrame,
    buckets: DataFrame,
) -> DataFrame:
    escalations = materialize(
        aftermath.find_privilege_escalations(post_takeover_calls, takeovers, roles)
    )
    read_stats = (
        aftermath.find_exposed_bucket_reads(post_takeover_calls, escalations, buckets)
        .groupBy("user_name")
        .agg(
            F.min("first_read").alias("first_read"),
            F.sum("read_count").alias("reads"),
            F.count("*").alias("buckets"),
            F.count_if("is_sensitive").alias("sensitive"),
            F.max(F.struct("is_sensitive", "read_count", "bucket_id"))[
                "bucket_id"
            ].alias("worst"),
        )
    )
    backdoor_stats = (
        persistence.find_backdoor_grants(post_takeover_calls)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("doors"),
            F.min(F.struct("granted_at", "resource_id")).alias("door"),
        )
    )
    attack_paths = (
        takeovers.join(escalations.drop("success_time"), "user_name", "left")
        .join(read_stats, "user_name", "left")
        .join(backdoor_stats, "user_name", "left")
    )
    steps = [
        (
            F.lit(True),
            "From {window_start}, logins as {user_name} were tried from {addresses} addresses.",
            catalog.SUSPICIOUS_IP,
        ),
        (
            F.lit(True),
            "At {success_time}, {success_ip} got in after {failures_before} failed attempt(s).",
            None,
        ),
        (
            all_not_null("role_id"),
            "At {escalated_at}, the account assumed the admin role {role_id}.",
            catalog.OVERPRIVILEGED_ROLE,
        ),
        (
            all_not_null("reads"),
            "From {first_read}, it read {reads} object(s) in {buckets} exposed bucket(s) such as "
            "{worst}; {sensitive} of them tagged as sensitive.",
            catalog.NO_ENCRYPTION,
        ),
        (
            all_not_null("doors"),
            "It created {doors} user(s) or role(s) and gave them admin rights, first "
            "{door.resource_id} at {door.granted_at}.",
            None,
        ),
    ]
    return _render_narrative(
        "account_takeover", attack_paths, "user_name", "success_time", steps
    )


def _build_ssh_scenarios(
    instances: DataFrame, post_takeover_calls: DataFrame
) -> DataFrame:
    instance_posture = resource_profiles(flatten_instances(instances))
    attack_paths = (
        instance_posture.where("overprivileged_role")
        .join(world_open_ssh(instances), "resource_id", "semi")
        .join(
            _aggregate_intruders_by_target(post_takeover_calls), "resource_id", "left"
        )
    )
    steps = [
        (
            F.lit(True),
            "The public machine {resource_id} admits SSH from the whole internet.",
            catalog.OPEN_SSH,
        ),
        (
            F.lit(True),
            "Its profile holds admin rights, so a shell on it controls the whole account.",
            catalog.OVERPRIVILEGED_ROLE,
        ),
        (
            F.col("no_encryption"),
            "Its first disk is not encrypted.",
            catalog.NO_ENCRYPTION,
        ),
        (
            F.col("monitoring_disabled"),
            "Its detailed monitoring is off, so a break-in could go unnoticed.",
            catalog.MONITORING_DISABLED,
        ),
        (
            all_not_null("intruders"),
            "From {intruded_at}, {intruders} taken account(s) such as {intruder} acted on it.",
            catalog.SUSPICIOUS_IP,
        ),
    ]
    return _render_narrative(
        "ssh_to_control_plane", attack_paths, "resource_id", "intruded_at", steps
    )


def _build_supply_chain_scenarios(
    roles: DataFrame,
    log: DataFrame,
    auth_events: DataFrame,
    post_takeover_calls: DataFrame,
    thresholds: Thresholds,
) -> DataFrame:
    deployment_roles = (
        flatten_roles(roles, "RoleName")
        .where(catalog.OVERPRIVILEGED_ROLE.broken() & has_specific_resource())
        .where(F.col("RoleName").rlike(DEPLOYMENT_ROLE_PATTERN))
        .groupBy("resource_id")
        .agg(F.min("RoleName").alias("role_name"))
    )
    role_users = (
        auth_events.where(is_attributed_change("AssumeRole"))
        .groupBy("resource_id", "user_name")
        .agg(F.count("*").alias("count"), F.min("event_time").alias("assumed_at"))
    )
    latest_backdoors = (
        persistence.find_backdoor_grants(log)
        .where(F.col("kind") == "user")
        .groupBy("user_name")
        .agg(F.max(F.struct("created_at", "resource_id")).alias("planted"))
    )
    subsequent_backdoor = F.when(
        F.col("planted.created_at") > F.col("assumed_at"), F.col("planted")
    )
    attacked_users = find_brute_forced_users(auth_events, thresholds).select(
        "user_name", "failures"
    )
    role_usage = (
        lookup_join(
            role_users,
            attacked_users.join(latest_backdoors, "user_name", "full"),
            ["user_name"],
            "left",
        )
        .groupBy("resource_id")
        .agg(
            F.sum("count").alias("uses"),
            F.count("*").alias("users"),
            F.count("failures").alias("attacked"),
            F.count(subsequent_backdoor).alias("planters"),
            F.max(subsequent_backdoor).alias("planted"),
        )
    )
    intruder_stats = _aggregate_intruders_by_target(
        post_takeover_calls.where(action_in("AssumeRole"))
    )
    attack_paths = deployment_roles.join(role_usage, "resource_id", "left").join(
        intruder_stats, "resource_id", "left"
    )
    steps = [
        (
            F.lit(True),
            "The deployment role {role_name} ({resource_id}) holds admin rights, so any step "
            "slipped into its pipeline runs with them and looks like a release.",
            catalog.OVERPRIVILEGED_ROLE,
        ),
        (
            all_not_null("uses"),
            "It was assumed {uses} time(s) by {users} user(s).",
            None,
        ),
        (
            F.col("attacked") > 0,
            "The password of {attacked} of them came under attack.",
            catalog.BRUTE_FORCE,
        ),
        (
            all_not_null("intruders"),
            "From {intruded_at}, {intruders} taken account(s) such as {intruder} assumed it.",
            catalog.SUSPICIOUS_IP,
        ),
        (
            all_not_null("planted"),
            "After assuming it, {planters} user(s) created an account and gave it admin rights, "
            "last {planted.resource_id} at {planted.created_at}.",
            None,
        ),
    ]
    return _render_narrative(
        "supply_chain", attack_paths, "resource_id", "intruded_at", steps
    )


def _aggregate_intruders_by_target(post_takeover_calls: DataFrame) -> DataFrame:
    return (
        post_takeover_calls.where(~failed() & has_specific_resource())
        .groupBy("resource_id")
        .agg(
            F.min("event_time").alias("intruded_at"),
            F.count_distinct("user_name").alias("intruders"),
            F.min("user_name").alias("intruder"),
        )
    )


def _render_narrative(
    scenario: str,
    attack_paths: DataFrame,
    subject_col: str,
    observed_at_col: str,
    steps: list[AttackStep],
) -> DataFrame:
    """Render each attack path as a numbered narrative. The first step is the entry point."""
    sentences = F.array_compact(
        F.array(
            *(
                F.when(condition, format_template(template))
                for condition, template, _ in steps
            )
        )
    )
    lines = F.transform(
        "sentences",
        lambda text, index: format_template("{n}. {s}", n=index + 1, s=text),
    )
    rules = [F.when(condition, rule.name) for condition, _, rule in steps if rule]
    return attack_paths.withColumn("sentences", sentences).select(
        F.lit(scenario).alias("scenario"),
        F.col(subject_col).alias("subject"),
        F.when(all_not_null(observed_at_col), "observed")
        .otherwise("possible")
        .alias("evidence"),
        F.col(observed_at_col).alias("observed_at"),
        F.size("sentences").alias("steps"),
        F.array_join(lines, "\n").alias("narrative"),
        F.concat_ws(", ", *rules).alias("rules"),
        rules[0].alias("rule"),
    )
