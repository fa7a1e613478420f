"""Streaming jobs that update findings and alerts as logs and snapshots arrive.

Audit records can arrive days late, and a late record may be the evidence that confirms an attack,
so these jobs never drop rows with a watermark. State is stored in date-partitioned tables, and
each batch reads only the partitions near its own event times.
"""
