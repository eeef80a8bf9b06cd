"""Declared schemas and fixed vocabularies.

Events are always read with these schemas: inference would scan the data and
would let one odd document change column types between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

SYSMON = "Microsoft-Windows-Sysmon/Operational"
SECURITY = "Security"
SYSTEM = "System"

# Fields of the sparse ``event_data`` record, in the order the shipper delivers them.
EVENT_DATA_FIELDS = (
    "Image ParentImage CommandLine ParentCommandLine CurrentDirectory Hashes IntegrityLevel "
    "LogonGuid LogonId ProcessGuid ProcessId ParentProcessGuid ParentProcessId "
    "TerminalSessionId User UtcTime TargetFilename Protocol Initiated SourceIsIpv6 SourceIp "
    "SourceHostname SourcePort SourcePortName DestinationIsIpv6 DestinationIp "
    "DestinationHostname DestinationPort DestinationPortName AuthenticationPackageName "
    "LogonType LogonProcessName TargetUserName TargetDomainName TargetUserSid TargetLogonId "
    "SubjectUserName SubjectDomainName SubjectUserSid SubjectLogonId IpAddress IpPort "
    "KeyLength LmPackageName ImpersonationLevel TransmittedServices param1 param2"
).split()

_S = T.StringType()
_L = T.LongType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


BEAT = _strings("hostname", "name", "version")
USER = _strings("domain", "identifier", "name", "type")
USER_DATA = _strings("xml_name", "param1", "param2", "binaryData")
EVENT_DATA = _strings(*EVENT_DATA_FIELDS)

# A delivered event document as the log shipper writes it.
WINLOG_EVENT = T.StructType(
    [
        T.StructField("doc_id", _S),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("doc_version", _S),
        T.StructField("activity_id", _S),
        T.StructField("beat", BEAT),
        T.StructField("computer_name", _S),
        T.StructField("event_data", EVENT_DATA),
        T.StructField("event_id", _L),
        T.StructField("host", _S),
        T.StructField("keywords", T.ArrayType(_S)),
        T.StructField("level", _S),
        T.StructField("log_name", _S),
        T.StructField("message", _S),
        T.StructField("opcode", _S),
        T.StructField("process_id", _L),
        T.StructField("provider_guid", _S),
        T.StructField("record_number", _S),
        T.StructField("source_name", _S),
        T.StructField("tags", T.ArrayType(_S)),
        T.StructField("task", _S),
        T.StructField("thread_id", _L),
        T.StructField("type", _S),
        T.StructField("user", USER),
        T.StructField("user_data", USER_DATA),
        T.StructField("version", _L),
    ]
)

# A stored alert: the event document without tags and keywords, plus its labels.
STORED_ALERT = T.StructType(
    [f for f in WINLOG_EVENT.fields if f.name not in ("tags", "keywords")]
    + [
        T.StructField("technique", T.ArrayType(_S)),
        T.StructField("tactics", T.ArrayType(_S)),
    ]
)

INDICATOR = T.StructType(
    [
        T.StructField("indicator_id", _L),
        T.StructField("kind", _S),
        T.StructField("value", _S),
        T.StructField("feed", _S),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_until", T.TimestampType()),
    ]
)

USER_RULE = T.StructType(
    [
        T.StructField("rule_id", _S),
        T.StructField("version", _L),
        T.StructField("name", _S),
        T.StructField("log_name", _S),
        T.StructField("event_ids", T.ArrayType(_L)),
        T.StructField("field", _S),
        T.StructField("pattern", _S),
        T.StructField("negate", T.BooleanType()),
        T.StructField("tactics", T.ArrayType(_S)),
        T.StructField("techniques", T.ArrayType(_S)),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("author_team", _S),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TACTIC_ORDER = T.StructType(
    [
        T.StructField("tactic_rank", T.IntegerType()),
        T.StructField("tactic", _S),
        T.StructField("short_name", _S),
    ]
)

SHIPPED_DOC = T.StructType([T.StructField("line_id", _L), T.StructField("file_name", _S), T.StructField("line", _S)])

ALERT_WRITE = T.StructType(
    [
        T.StructField("write_id", _L),
        T.StructField("run_id", _S),
        T.StructField("batch_id", _L),
        T.StructField("rule_id", _S),
        T.StructField("event_uid", _S),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

HIT_EXPORT = T.StructType(
    [
        T.StructField("line_id", _L),
        T.StructField("file_name", _S),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("line", _S),
    ]
)

# The ten ATT&CK tactics in kill-chain order, with their short names.
TACTICS = (
    ("Persistence", "PER"),
    ("Privilege Escalation", "PRV"),
    ("Defense Evasion", "DEF"),
    ("Credential Access", "CRD"),
    ("Discovery", "DIS"),
    ("Lateral Movement", "LAT"),
    ("Execution", "EXE"),
    ("Collection", "COL"),
    ("Exfiltration", "EXF"),
    ("Command and Control", "C2"),
)

# The seven tactics the built-in rules can emit; the default scope of host assessment.
BUILTIN_RULE_TACTICS = (
    "Persistence",
    "Privilege Escalation",
    "Defense Evasion",
    "Discovery",
    "Lateral Movement",
    "Execution",
    "Command and Control",
)

# Columns of a normalised event row.
NORMALIZED_COLUMNS = (
    "event_uid doc_id ts host log_name event_id record_number level top_process_id image "
    "parent_image command_line process_guid parent_process_guid process_id parent_process_id "
    "source_ip source_port destination_ip destination_port logon_type auth_package "
    "target_user_name target_domain_name param1 param2"
).split()

# Columns of an alert row produced by detection.
ALERT_COLUMNS = (
    "rule_id event_uid host ts log_name event_id record_number tactics techniques event_date"
).split()
