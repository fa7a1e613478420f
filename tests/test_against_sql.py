"""Compare every job that can be expressed in SQL against its reference query run in DuckDB."""

import pytest

from tests.crowded import DenseDataGenerator
from tests.support import assert_matches, create_database
from vigilake.detection import queries as detection
from vigilake.detection import sql as detection_sql
from vigilake.ingest import queries as ingest
from vigilake.ingest import sql as ingest_sql
from vigilake.investigations import queries as investigations
from vigilake.investigations import sql as investigations_sql
from vigilake.models import queries as models
from vigilake.models import sql as models_sql
from vigilake.plans import queries as plans
from vigilake.plans import sql as plans_sql
from vigilake.posture import queries as posture
from vigilake.posture import sql as posture_sql
from vigilake.reporting import queries as reporting
from vigilake.reporting import sql as reporting_sql
from vigilake.streaming import queries as streaming
from vigilake.streaming import sql as streaming_sql

SQL_BY_QUERY = {
    plans.audit_end_to_end: plans_sql.FINDINGS_IN_FILES,
    plans.parse_raw_files: plans_sql.INGEST_SUMMARY,
    plans.audit_raw_tables: plans_sql.FINDINGS_IN_RAW_TABLES,
    plans.incremental_log_load: plans_sql.FIRST_DELIVERIES,
    plans.inventory_upsert: plans_sql.CURRENT_INVENTORY,
    plans.findings_history_merge: plans_sql.FINDINGS_HISTORY,
    ingest.ingest_audit_files: ingest_sql.FILE_LOG,
    ingest.ingest_resource_files: ingest_sql.LISTINGS,
    ingest.normalize_audit_records: ingest_sql.ACCESS_LOG,
    ingest.normalize_buckets: ingest_sql.BUCKET_ROWS,
    ingest.normalize_instances: ingest_sql.INSTANCE_ROWS,
    ingest.normalize_roles: ingest_sql.ROLE_ROWS,
    ingest.normalize_resources: ingest_sql.INVENTORY,
    ingest.ingest_quality_by_day: ingest_sql.QUALITY_BY_DAY,
    detection.all_findings: detection_sql.ALL_FINDINGS,
    detection.rule_public_storage: detection_sql.PUBLIC_STORAGE,
    detection.rule_open_ssh: detection_sql.OPEN_SSH,
    detection.rule_overprivileged_role: detection_sql.OVERPRIVILEGED_ROLE,
    detection.rule_no_encryption: detection_sql.NO_ENCRYPTION,
    detection.rule_monitoring_disabled: detection_sql.MONITORING_DISABLED,
    detection.rule_brute_force: detection_sql.BRUTE_FORCE,
    detection.rule_suspicious_ip: detection_sql.SUSPICIOUS_IP,
    detection.rule_admin_overuse: detection_sql.ADMIN_OVERUSE,
    detection.rule_threshold_sweep: detection_sql.THRESHOLD_SWEEP,
    reporting.findings_by_severity: reporting_sql.COUNT_BY_SEVERITY,
    reporting.report_listing: reporting_sql.EXPLAINED_LISTING,
    reporting.dashboard_panels: reporting_sql.ON_CALL_PANELS,
    reporting.dashboard_listing: reporting_sql.ON_CALL_FINDINGS,
    reporting.findings_recommended: reporting_sql.REMEDIATION_PLAN,
    reporting.finding_overlap: reporting_sql.OVERLAPPING_RULES,
    reporting.resource_risk_ranking: reporting_sql.RISK_RANKING,
    investigations.brute_force_episodes: investigations_sql.FAILURE_EPISODES,
    investigations.bruteforce_then_success: investigations_sql.BRUTE_FORCE_SUCCESSES,
    investigations.bruteforce_no_success: investigations_sql.BRUTE_FORCE_WITHOUT_SUCCESS,
    investigations.multi_ip_success: investigations_sql.TAKEOVERS,
    investigations.credential_stuffing_sources: investigations_sql.STUFFING_SOURCES,
    investigations.new_ip_logins: investigations_sql.LOGINS_FROM_NEW_ADDRESSES,
    investigations.attack_campaigns: investigations_sql.CAMPAIGNS,
    investigations.admin_sessions: investigations_sql.BUSY_ADMIN_SESSIONS,
    investigations.foreign_access_key: investigations_sql.CROSS_USER_KEY_ATTEMPTS,
    investigations.create_role_then_attach: investigations_sql.CREATED_ROLES_WITH_POLICIES,
    investigations.admin_backdoor_grants: investigations_sql.BACKDOOR_GRANTS,
    investigations.admin_grant_lifetimes: investigations_sql.ADMIN_GRANT_LIFETIMES,
    investigations.account_lineage: investigations_sql.LINEAGE,
    investigations.post_compromise_actions: investigations_sql.ACTIONS_AFTER_TAKEOVER,
    investigations.credential_spread: investigations_sql.COMPROMISED_ACCOUNTS,
    investigations.compromise_to_sensitive_data: investigations_sql.EXPOSED_READS,
    posture.environment_overview: posture_sql.OVERVIEW,
    posture.admin_share: posture_sql.ADMIN_SHARES,
    posture.posture_by_environment: posture_sql.VIOLATIONS_BY_ENVIRONMENT,
    posture.sensitive_unencrypted: posture_sql.SENSITIVE_UNENCRYPTED_BUCKETS,
    posture.public_unlogged: posture_sql.PUBLIC_UNLOGGED_BUCKETS,
    posture.unsafe_log_targets: posture_sql.UNSAFE_LOG_TARGETS,
    posture.undocumented_admin_role: posture_sql.UNDOCUMENTED_ADMIN_ROLES,
    posture.ssh_admin_path: posture_sql.SSH_ADMIN_PATHS,
    posture.enrich_log_with_resources: posture_sql.ENRICHED_LOG,
    posture.flagged_resource_activity: posture_sql.FLAGGED_ACTIVITY,
    posture.unused_admin_roles: posture_sql.UNASSUMED_ADMIN_ROLES,
    posture.world_open_port_ranges: posture_sql.WORLD_OPEN_PORT_RANGES,
    posture.ssh_rule_blind_spots: posture_sql.SSH_RULE_DISAGREEMENTS,
    posture.ssh_lateral_reach: posture_sql.SSH_REACHABILITY,
    posture.config_drift: posture_sql.SETTING_CHANGES,
    posture.drift_attribution: posture_sql.ATTRIBUTED_CHANGES,
    posture.access_while_public: posture_sql.CALLS_WHILE_PUBLIC,
    streaming.stream_audit_files: streaming_sql.DISTINCT_FILE_EVENTS,
    streaming.stream_brute_force: detection_sql.BRUTE_FORCE,
    streaming.stream_suspicious_ip: detection_sql.SUSPICIOUS_IP,
    streaming.stream_admin_overuse: detection_sql.DATED_ADMIN_OVERUSE,
    streaming.stream_user_sessions: streaming_sql.USER_SESSIONS,
    streaming.stream_role_then_attach: streaming_sql.ROLE_GRANT_ALERTS,
    streaming.stream_public_bucket_access: streaming_sql.PUBLIC_BUCKET_ALERTS,
    streaming.stream_failure_monitor: streaming_sql.FAILURE_COUNTS,
    streaming.stream_open_findings: streaming_sql.OPEN_FINDINGS,
    models.user_daily_baseline: models_sql.DAILY_BASELINE,
    models.similar_access_users: models_sql.SIMILAR_USERS,
    models.action_sequence_surprise: models_sql.DAILY_SURPRISAL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("crowded")
    DenseDataGenerator(seed=1).write(data_dir)
    return str(data_dir)


@parametrize_queries
def test_matches_sql_on_realistic_data(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    assert_matches(
        query(spark, data_dir), create_database(data_dir).sql(SQL_BY_QUERY[query])
    )


@parametrize_queries
def test_matches_sql_on_dense_data_without_broadcast_joins(
    spark, crowded_dir, as_if_large, query
):
    assert_matches(
        query(spark, crowded_dir), create_database(crowded_dir).sql(SQL_BY_QUERY[query])
    )
