"""Entry points that run investigations on the tables in `data_dir` with default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.ingest.records import access_log
from vigilake.investigations import aftermath, logins, narratives, persistence, sessions
from vigilake.sources.tables import read_log, read_table, read_tables, write_table
from vigilake.workspace import scratch_path


def brute_force_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brute-force episode with its time range, failure counts and source IP count."""
    return logins.find_failure_episodes(read_log(spark, data_dir))


def bruteforce_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brute-forced users who logged in from an IP address with earlier failures that day."""
    return logins.find_brute_force_successes(read_log(spark, data_dir))


def bruteforce_no_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brute-forced users whose failures never led to a successful login."""
    return logins.find_brute_force_without_success(read_log(spark, data_dir))


def multi_ip_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely account takeovers and the source IP of each successful login."""
    return logins.find_account_takeovers(read_log(spark, data_dir))


def credential_stuffing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins for at least five users within 30 minutes."""
    return logins.find_credential_stuffing_sources(read_log(spark, data_dir))


def new_ip_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first logins from new IP addresses by users with an established login history."""
    return logins.find_logins_from_new_addresses(read_log(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacked users into campaigns by shared source IP addresses."""
    return logins.find_attack_campaigns(read_log(spark, data_dir))


def admin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the admin account's high-activity sessions."""
    return sessions.find_busy_admin_sessions(read_log(spark, data_dir))


def foreign_access_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts to create an access key for a user other than the caller."""
    return persistence.find_cross_user_key_attempts(read_log(spark, data_dir))


def create_role_then_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles whose creator later attached a policy."""
    return persistence.find_created_roles_with_policies(read_log(spark, data_dir))


def admin_backdoor_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and roles that were granted admin privileges by their creator."""
    records = read_table(spark, data_dir, "audit_records")
    return persistence.find_backdoor_grants(
        persistence.build_log_with_policies(records)
    )


def admin_grant_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when admin policies were attached to and detached from roles, and by whom."""
    return persistence.compute_admin_grant_lifetimes(
        read_table(spark, data_dir, "audit_records")
    )


def account_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each created user back to the account that started its creation chain."""
    return persistence.trace_user_lineage(read_log(spark, data_dir))


def post_compromise_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's actions after a likely takeover."""
    log = read_log(spark, data_dir)
    return aftermath.summarize_post_takeover_actions(
        log, logins.find_account_takeovers(log)
    )


def credential_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all accounts reachable from a likely takeover by lateral movement."""
    log = read_log(spark, data_dir)
    return aftermath.find_compromised_accounts(log, logins.find_account_takeovers(log))


def compromise_to_sensitive_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attack paths from a likely takeover through an admin role to exposed buckets."""
    records, roles, buckets = read_tables(
        spark, data_dir, "audit_records", "iam_roles", "s3_buckets"
    )
    return aftermath.find_breach_paths(access_log(records), roles, buckets)


def attack_narratives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write breach scenarios as a table and as Markdown, and return the stored table.

    `output_dir` defaults to a path in the shared scratch directory.
    """
    output_dir = output_dir or scratch_path(spark, "narratives")
    table_names = (
        "audit_records",
        "s3_buckets",
        "ec2_instances",
        "iam_roles",
        "rule_guide",
    )
    scenarios_df = narratives.scenarios(*read_tables(spark, data_dir, *table_names))
    stored_df = write_table(scenarios_df, f"{output_dir}/scenarios")
    narratives.write_scenarios(stored_df, f"{output_dir}/scenarios_markdown")
    return stored_df
