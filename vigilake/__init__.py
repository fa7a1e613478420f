"""Security audits of cloud activity logs and resource inventories on Apache Spark."""
