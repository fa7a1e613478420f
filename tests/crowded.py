"""Generate small random tables that are dense in edge cases. All data is synthetic.

Low-cardinality names and coarse timestamps make ties, duplicates, exact window boundaries, cycles
and reused IDs common. Rows are unordered, the log is skewed (one user has a third of the rows),
and any field may be null.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import to_arrow_table, at
from vigilake.detection.catalog import RULES
from vigilake.ingest.resources import ADMIN_POLICIES, READ_ONLY_POLICIES
from vigilake.schemas import TABLE_SCHEMAS

USERS = [f"u{i}" for i in range(24)] + ["ADMIN", "admin ", "Zoë", "zoë", "10.0.0.1"]
LOCKED_OUT_USER = USERS[0]
BUCKETS = [f"b{i}" for i in range(6)]
ROLES = [f"r{i}" for i in range(6)]
INSTANCES = [f"m{i}" for i in range(60)]
POLICIES = [*ADMIN_POLICIES, READ_ONLY_POLICIES[0], ADMIN_POLICIES[0] + "-Sandbox"]
TARGETS_BY_ACTION = {
    "ConsoleLogin": ["unknown"],
    "GetObject": BUCKETS,
    "PutBucketAcl": BUCKETS,
    "AssumeRole": ROLES[:3],
    "CreateRole": ROLES,
    "AttachRolePolicy": ROLES,
    "DetachRolePolicy": ROLES,
    "CreateUser": USERS[3:],
    "AttachUserPolicy": USERS,
    "CreateAccessKey": USERS,
}
ACTIONS = [*TARGETS_BY_ACTION, *["ConsoleLogin"] * 8]
BASE_TIME_OFFSETS = [0, 2 * 3600, 86400, 7 * 86400, 9 * 86400 + 3600]


class DenseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> None:
        api_calls = [self.call() for _ in range(4000)]
        tables = {
            "access_logs": api_calls + api_calls[:200],
            "resource_rows": [self.resource_row() for _ in range(80)],
            "audit_records": self.deliveries(3000),
            "s3_buckets": [self.bucket() for _ in range(30)],
            "ec2_instances": [self.instance(INSTANCES) for _ in range(150)],
            "iam_roles": [self.role() for _ in range(30)],
            "audit_files": self.audit_files(30),
            "resource_files": [self.snapshot(file_id) for file_id in range(45)],
            "rule_guide": [
                (rule.name, "Urgent", "fix", "why", None) for rule in RULES[1:]
            ],
        }
        for name, records in tables.items():
            pq.write_table(
                to_arrow_table(records, TABLE_SCHEMAS[name]),
                output_dir / f"{name}.parquet",
            )

    def pick(self, *values):
        return None if self.random.random() < 0.04 else self.random.choice(values)

    def some(self, factory, max_items=3):
        return self.pick(
            [self.pick(factory()) for _ in range(self.random.randint(0, max_items))]
        )

    def time(self):
        offset = self.random.randint(-14, 14) * 150
        return at(
            self.random.choice(BASE_TIME_OFFSETS)
            + offset
            + self.random.choice([0, 0, 0, 1e-6, -1e-6])
        )

    def call(self):
        user = self.pick(*USERS, *["admin"] * (len(USERS) // 2))
        rare_ip = f"{user}-{self.random.randint(0, 30)}"
        source_ip = self.pick(*[f"home-{user}"] * 5, "10.0.0.1", rare_ip)
        action = self.pick(*ACTIONS)
        target = self.pick(*TARGETS_BY_ACTION.get(action, INSTANCES[:3]), "unknown")
        status = self.random.choice(["success", "success", "fail", "fail", "FAIL"])
        if user == LOCKED_OUT_USER:
            status = "fail"
        return (self.pick(self.time()), user, source_ip, action, target, status)

    def resource_row(self):
        return (
            self.pick(*BUCKETS, *ROLES, *INSTANCES[:4], "unknown", "user:u1"),
            self.pick("S3", "EC2", "EC2", "IAM", "ec2"),
            self.pick(True, False),
            self.pick(22, 22, 0),
            self.pick("admin", "Admin", "user"),
            self.pick(True, True, True, False),
            self.pick(True, False),
        )

    def record(self, event_id):
        event_time, user, source_ip, action, target, status = self.call()
        target_key = self.random.choice(["bucketName", "roleName", "userName"])
        return {
            "eventID": event_id,
            "eventTime": (
                f"{event_time.isoformat()}+09:00"
                if event_time
                else self.pick("", "soon")
            ),
            "eventName": action,
            "errorCode": "Denied" if status == "fail" else self.pick(""),
            "sourceIPAddress": source_ip,
            "userIdentity": self.pick({"userName": user}),
            "requestParameters": {
                target_key: target,
                "policyArn": self.pick(*POLICIES),
            },
        }

    def deliveries(self, count):
        """Generate records with reused event IDs. Only exact duplicates also share a delivery time."""
        records = [
            {
                **self.record(f"e{self.random.randint(0, count)}"),
                "delivered_at": at(self.random.choice(BASE_TIME_OFFSETS) + i),
            }
            for i in range(count)
        ]
        return records + records[:100]

    def audit_files(self, count):
        records = [self.record(self.pick(f"e{i // 2}")) for i in range(1500)]
        bodies = [
            self.body(
                {"Records": self.random.choices(records, k=self.random.randint(0, 120))}
            )
            for _ in range(count)
        ]
        return [(file_id, at(file_id), body) for file_id, body in enumerate(bodies)]

    def tags(self):
        keys = ("env", "Env", "data-classification")
        values = ("sensitive", "Live", "")
        return self.some(
            lambda: {"Key": self.pick(*keys), "Value": self.pick(*values)}, 5
        )

    def bucket(self):
        access_flags = ("BlockPublicAcls", "RestrictPublicBuckets")
        return {
            "BucketId": self.pick(*BUCKETS),
            "Name": self.pick(*BUCKETS, *ROLES),
            "BucketAcl": self.pick("private", "public-read-write"),
            "Tags": self.tags(),
            "Logging": self.pick(None, {"TargetBucket": self.pick(*BUCKETS, "gone")}),
            "PublicAccessBlockConfiguration": self.pick(
                {flag: self.pick(True, True, False) for flag in access_flags}
            ),
            "ServerSideEncryptionConfiguration": self.pick(
                {"Rules": self.some(dict, 1)}
            ),
        }

    def permission(self):
        open_cidrs = ["0.0.0.0/0"] * self.random.choice([0, 1, 20])

        def make_ip_range():
            private_cidr = f"10.0.{self.random.randint(0, 30)}.9/{self.random.choice([23, 24, 29, 32])}"
            return {
                "CidrIp": self.pick(
                    *[private_cidr] * 12, *open_cidrs, "10.0.0.0/33", "anywhere"
                )
            }

        return {
            "IpProtocol": self.pick("tcp", "tcp", "tcp", "udp", "-1"),
            "FromPort": self.pick(-5, 20, 22, 22, 23, 81, 70000),
            "ToPort": self.pick(-1, 22, 22, 80, 90, 70000),
            "IpRanges": self.some(make_ip_range),
        }

    def instance(self, instance_ids):
        private_ip = (
            f"10.0.{self.random.randint(0, 30)}.{self.random.choice([9, 10, 200, 256])}"
        )
        return {
            "InstanceId": self.pick(*instance_ids, "unknown"),
            "VpcId": self.pick("v1", "v2", "v3", "v4"),
            "PublicIpAddress": self.pick("", "192.0.2.1"),
            "PrivateIpAddress": self.pick(private_ip),
            "SecurityGroups": self.some(
                lambda: {"IpPermissions": self.some(self.permission)}
            ),
            "IamInstanceProfile": self.pick(
                {"Arn": self.pick("Admin-reader", "thread", "web")}
            ),
            "BlockDeviceMappings": self.some(
                lambda: {"Ebs": {"Encrypted": self.pick(True)}}
            ),
            "Monitoring": self.pick({"State": self.pick("Enabled", "disabled")}),
            "Tags": self.tags(),
        }

    def role(self):
        def make_policies():
            return self.some(lambda: {"PolicyArn": self.pick(*POLICIES)}, 2)

        return {
            "RoleId": self.pick(*ROLES, BUCKETS[0]),
            "RoleName": self.pick("ci-runner", "viewer"),
            "Description": self.pick("", " ", "text"),
            "Tags": self.pick([], self.tags()),
            "AttachedPolicies": make_policies(),
            "InlinePolicies": make_policies(),
        }

    def snapshot(self, file_id):
        document = {
            "S3Buckets": self.some(self.bucket, 6),
            "EC2Instances": self.some(lambda: self.instance(INSTANCES[:3])),
            "IAMRoles": self.some(self.role, 5),
        }
        collected_at = at(
            self.random.choice(BASE_TIME_OFFSETS) + self.random.choice([-900, 0, 900])
        )
        body = self.body(self.random.choice([document] * 7 + [{}]))
        return (file_id, self.random.randint(1, 3), collected_at, body)

    def body(self, document):
        text = json.dumps(document, indent=self.random.choice([None, 1]))
        return text[:-1] if self.random.random() < 0.1 else text
